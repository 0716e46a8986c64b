"""Which ads lead to payments: each payment is credited to the buyer's last ad click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.operators.sequence import latest_before
from learnlake.plans.clickstream import VALID_ACTIONS_SQL

DAY_MS = 86_400_000


def ad_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Clicks, payments and distinct buyers per ad.

    A payment belongs to the ad that the same user clicked last, at or before
    the payment and however long ago; of clicks in one millisecond the
    greatest ad wins.  Payments without an earlier click form a row with a
    NULL ad, so payments add up to all payment lines.
    """
    valid = clicks.where(F.col("epoch_ms").isNotNull() & F.col("user_id").isNotNull())
    # Lines of one user at one moment are counted first; all share their ad.
    payments = (actions.where(F.col("action") == "pay")
                .select("user_id", F.unix_millis(F.col("action_time").cast("timestamp")).alias("epoch_ms"))
                .groupBy("user_id", "epoch_ms").agg(F.count("*").alias("n")))
    moments = valid.groupBy("user_id", "epoch_ms").agg(F.max("ad").alias("ad"))
    credited = latest_before(payments, moments, ["user_id"], "epoch_ms", "ad", DAY_MS)
    buyers = credited.groupBy("ad", "user_id").agg(F.sum("n").alias("n")).groupBy("ad").agg(
        F.lit(0).alias("clicks"), F.sum("n").alias("payments"), F.count("*").alias("buyers"))
    clicked = valid.groupBy("ad").agg(F.count("*").alias("clicks"), F.lit(0).alias("payments"), F.lit(0).alias("buyers"))
    return clicked.unionByName(buyers).groupBy("ad").agg(*[F.sum(c).alias(c) for c in ("clicks", "payments", "buyers")])


AD_ATTRIBUTION_SQL = f"""WITH {VALID_ACTIONS_SQL},
clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS ms, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad
  FROM (SELECT string_split(line, ' ') AS f FROM ad_click_log)
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
),
pays AS (SELECT row_number() OVER () AS id, user_id, epoch_ms(action_time) AS ms FROM actions
         WHERE click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL),
credited AS (SELECT p.id, any_value(p.user_id) AS user_id, arg_max(c.ad, (c.ms, c.ad)) AS ad
             FROM pays p LEFT JOIN clicks c ON c.user_id = p.user_id AND c.ms <= p.ms GROUP BY p.id),
paid AS (SELECT ad, count(*) AS payments, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad),
seen AS (SELECT ad, count(*) AS clicks FROM clicks GROUP BY ad)
SELECT coalesce(seen.ad, paid.ad) AS ad, coalesce(clicks, 0) AS clicks, coalesce(payments, 0) AS payments, coalesce(buyers, 0) AS buyers
FROM seen FULL JOIN paid ON seen.ad = paid.ad
"""

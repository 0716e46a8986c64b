"""Clickstream analyses over the shop action log and the ad click log.

Each analysis is a pure function of parsed DataFrames.  Aggregations run
partial-then-final (map-side combine), joins with product and city lookups
happen after aggregation so they see one row per (product, city) rather than
one per click, and per-group top-k uses window limits that Spark pushes
below the shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
landing tables; the test suite compares both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions import floor_div, millis_between
from learnlake.operators.aggregates import share_summary
from learnlake.operators.ranking import top_k, top_k_per_group
from learnlake.operators.sequence import with_next_event

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


# --------------------------------------------------------------------------
# Category counts and the top categories
# --------------------------------------------------------------------------

def category_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category, most active first.

    A click counts for its category; an order or payment counts once per
    item of its category list, repeats included.
    """
    items = actions.select("action", F.explode("category_ids").alias("category_id"))
    counts = (items.where(F.col("category_id").isNotNull())
              .groupBy("category_id")
              .agg(F.count_if(F.col("action") == "click").alias("click_count"),
                   F.count_if(F.col("action") == "order").alias("order_count"),
                   F.count_if(F.col("action") == "pay").alias("pay_count")))
    return counts.orderBy(*_category_order())


def _category_order():
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most clicks, then orders, then payments."""
    counts = category_action_counts(actions)
    return top_k(counts, _category_order(), k)


def top_sessions_per_category(actions: DataFrame, k: int = 10) -> DataFrame:
    """For each top-``k`` category, the ``k`` sessions with the most clicks in it.

    The top categories (exactly ``k`` rows) are broadcast into a semi-join,
    so the click scan is filtered map-side; per-category ranking keeps at
    most ``k`` sessions per category in every task before the shuffle.
    """
    best = top_categories(actions, k).select("category_id")
    clicks = (actions.where(F.col("click_category_id").isNotNull())
              .select(F.col("click_category_id").alias("category_id"), "session_id")
              .join(F.broadcast(best), "category_id", "left_semi"))
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    return top_k_per_group(counts, ["category_id"],
                           [F.col("click_count").desc(), F.col("session_id").asc()], k)


# --------------------------------------------------------------------------
# Page paths within sessions
# --------------------------------------------------------------------------

def _session_moves(actions: DataFrame, bucket_seconds: int) -> DataFrame:
    return with_next_event(actions.select("session_id", "page_id", "action_time", "line"),
                           keys=["session_id"], time_col="action_time", tiebreak=["line"],
                           carry=["page_id", "action_time"], bucket_seconds=bucket_seconds)


def page_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH,
                    bucket_seconds: int = 3600) -> DataFrame:
    """For each adjacent pair (a, b) of ``path``: direct a→b moves ÷ all views of a.

    Moves are formed within a session, ordered by time then line text, before
    any filtering; a pair never seen gives no row.
    """
    pairs = list(zip(path[:-1], path[1:]))
    pair_df = actions.sparkSession.createDataFrame(pairs, "from_page bigint, to_page bigint")
    # One pass: every view with its successor page (NULL for a session's last
    # view); views per page and moves per pair both come from these counts.
    counts = (_session_moves(actions, bucket_seconds)
              .where(F.col("page_id").isin(list(path)))
              .groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
              .agg(F.count(F.lit(1)).alias("n")))
    views = counts.groupBy("from_page").agg(F.sum("n").alias("views"))
    moves = counts.join(F.broadcast(pair_df), ["from_page", "to_page"], "inner")
    return (moves.join(views, "from_page")
            .select("from_page", "to_page",
                    (F.col("n").cast("double") / F.col("views").cast("double")).alias("rate")))


def page_dwell_time(actions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per (session, page): summed milliseconds to the next action ÷ all visits.

    The division is an integer division and counts the session's last visit,
    which has no dwell; a page seen only as a session's last action gives no row.
    """
    moves = _session_moves(actions, bucket_seconds)
    dwell = millis_between("action_time", "next_action_time")
    agg = (moves.groupBy("session_id", "page_id")
           .agg(F.sum(dwell).alias("total"), F.count(dwell).alias("dwells"),
                F.count(F.lit(1)).alias("visits"))
           .where(F.col("dwells") > 0))
    return agg.select("session_id", "page_id", floor_div("total", "visits").alias("avg_ms"))


# --------------------------------------------------------------------------
# Ads, products and keywords
# --------------------------------------------------------------------------

def top_ads_per_province(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads in each province (ties broken by ad id)."""
    counts = clicks.groupBy("province", "ad").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k_per_group(counts, ["province"], [F.col("clicks").desc(), F.col("ad").asc()], k)


def top_products_per_area(actions: DataFrame, products: DataFrame, cities: DataFrame,
                          k: int | None = 2) -> DataFrame:
    """Most-clicked products per sales area, with the shares of their top two cities.

    Clicks are first counted per (product id, city id), so the lookups join
    against one row per pair.  Products are ranked by clicks within their
    area (ties share a rank, gaps follow) and ranks ``<= k`` kept
    (``k=None`` keeps all).  ``city_remark`` names the two cities with the
    most clicks and their percentage (one decimal, half-up), plus
    ``other`` with the remaining share when there are more cities.
    """
    pair_counts = (actions.where(F.col("click_product_id").isNotNull())
                   .groupBy(F.col("click_product_id").alias("product_id"), "city_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    by_city = (pair_counts.join(products.select("product_id", "product_name"), "product_id")
               .join(cities.select("city_id", "city_name", "area"), "city_id")
               .groupBy("area", "product_name", "city_name").agg(F.sum("n").alias("n")))
    by_product = (by_city.groupBy("area", "product_name")
                  .agg(F.sum("n").cast("bigint").alias("click_count"),
                       F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"),
                                                            F.col("city_name").alias("label"),
                                                            F.col("n").alias("n")))).alias("cities")))
    if k is not None:
        by_product = top_k_per_group(by_product, ["area"], [F.col("click_count").desc()], k, method="rank")
    remark = share_summary(F.col("cities"), F.col("click_count"), top=2, other="other")
    return by_product.select("area", "product_name", "click_count", remark.alias("city_remark"))


def word_count(actions: DataFrame) -> DataFrame:
    """Occurrences of each word of the search keywords (split on single spaces, case kept)."""
    words = (actions.where(F.col("search_keyword").isNotNull())
             .select(F.explode(F.split("search_keyword", " ", -1)).alias("word"))
             .where(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def keyword_search(actions: DataFrame, text: str = "spark") -> DataFrame:
    """Actions whose search keyword contains ``text`` (case-sensitive substring)."""
    return (actions.where(F.col("search_keyword").contains(text))
            .select("user_id", "session_id", "action_time", "search_keyword"))


# --------------------------------------------------------------------------
# Sampling and layout
# --------------------------------------------------------------------------

def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_with_replacement(df: DataFrame, rate: float = 1.5, seed: int = 42) -> DataFrame:
    """Poisson sample: each row repeated k ~ Poisson(``rate``) times; ``rate`` may exceed 1."""
    return df.sample(withReplacement=True, fraction=rate, seed=seed)


def redistribute(df: DataFrame, n: int = 8, keys: Sequence[str] | None = None) -> DataFrame:
    """Re-lay ``df`` out into ``n`` partitions, by hash of ``keys`` or round-robin.

    Adds ``partition_id`` so each row reports the partition holding it.
    """
    laid = df.repartition(n, *keys) if keys else df.repartition(n)
    return laid.withColumn("partition_id", F.spark_partition_id())


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the landing tables
# --------------------------------------------------------------------------

VALID_ACTIONS_SQL = """
actions_split AS (
  SELECT line, string_split(line, '_') AS f FROM action_log
),
actions_typed AS (
  SELECT line,
    f[1] AS date,
    TRY_CAST(f[2] AS BIGINT) AS user_id,
    f[3] AS session_id,
    TRY_CAST(f[4] AS BIGINT) AS page_id,
    try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS action_time,
    NULLIF(f[6], 'null') AS search_keyword,
    NULLIF(TRY_CAST(f[7] AS BIGINT), -1) AS click_category_id,
    NULLIF(TRY_CAST(f[8] AS BIGINT), -1) AS click_product_id,
    NULLIF(f[9], 'null') AS order_category_ids,
    NULLIF(f[11], 'null') AS pay_category_ids,
    NULLIF(TRY_CAST(f[13] AS BIGINT), -1) AS city_id,
    len(f) = 13
      AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND coalesce(regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
      AND coalesce(regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)
      AND coalesce(regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL, false)
      AND coalesce(regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL, false)
      AND coalesce(regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL, false)
      AS valid
  FROM actions_split
),
actions AS (SELECT * FROM actions_typed WHERE valid)
"""

_CATEGORY_COUNTS_SQL = f"""
WITH {VALID_ACTIONS_SQL},
items AS (
  SELECT
    CASE WHEN click_category_id IS NOT NULL THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS action,
    CASE WHEN click_category_id IS NOT NULL THEN [click_category_id]
         WHEN order_category_ids IS NOT NULL
           THEN list_transform(string_split(order_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT))
         WHEN pay_category_ids IS NOT NULL
           THEN list_transform(string_split(pay_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS cats
  FROM actions
),
exploded AS (SELECT action, unnest(cats) AS category_id FROM items),
category_counts AS (
  SELECT category_id,
    count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count,
    count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM exploded WHERE category_id IS NOT NULL GROUP BY category_id
)"""

CATEGORY_ACTION_COUNTS_SQL = _CATEGORY_COUNTS_SQL + """
SELECT category_id, click_count, order_count, pay_count FROM category_counts
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
"""

TOP_CATEGORIES_SQL = CATEGORY_ACTION_COUNTS_SQL + " LIMIT 10"

TOP_SESSIONS_PER_CATEGORY_SQL = _CATEGORY_COUNTS_SQL + """,
top AS (SELECT category_id FROM category_counts
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions WHERE click_category_id IN (SELECT category_id FROM top)
  GROUP BY 1, 2
)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM session_clicks) WHERE rn <= 10
"""

PAGE_CONVERSION_SQL = f"""
WITH {VALID_ACTIONS_SQL},
ordered AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, line) AS next_page
  FROM actions
),
pairs AS (SELECT CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b
          FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(a, b)),
moves AS (SELECT page_id AS a, next_page AS b, count(*) AS n FROM ordered
          WHERE next_page IS NOT NULL GROUP BY 1, 2),
views AS (SELECT page_id AS a, count(*) AS v FROM actions GROUP BY 1)
SELECT p.a AS from_page, p.b AS to_page, CAST(m.n AS DOUBLE) / CAST(v.v AS DOUBLE) AS rate
FROM pairs p JOIN moves m ON m.a = p.a AND m.b = p.b JOIN views v ON v.a = p.a
"""

PAGE_DWELL_TIME_SQL = f"""
WITH {VALID_ACTIONS_SQL},
ordered AS (
  SELECT session_id, page_id, action_time,
    lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time, line) AS next_time
  FROM actions
)
SELECT session_id, page_id,
  CAST(sum(epoch_ms(next_time) - epoch_ms(action_time)) // count(*) AS BIGINT) AS avg_ms
FROM ordered GROUP BY session_id, page_id HAVING count(next_time) > 0
"""

TOP_ADS_PER_PROVINCE_SQL = """
WITH parts AS (SELECT string_split(line, ' ') AS f FROM ad_click_log),
clicks AS (
  SELECT f[2] AS province, TRY_CAST(f[5] AS BIGINT) AS ad FROM parts
  WHERE len(f) = 5 AND coalesce(regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false)
),
counts AS (SELECT province, ad, count(*) AS clicks FROM clicks GROUP BY 1, 2)
SELECT province, ad, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad) AS rn FROM counts)
WHERE rn <= 3
"""

TOP_PRODUCTS_PER_AREA_SQL = f"""
WITH {VALID_ACTIONS_SQL},
by_city AS (
  SELECT c.area, p.product_name, c.city_name, count(*) AS n
  FROM actions a
  JOIN product_dim p ON p.product_id = a.click_product_id
  JOIN city_dim c ON c.city_id = a.city_id
  GROUP BY 1, 2, 3
),
by_product AS (SELECT area, product_name, CAST(sum(n) AS BIGINT) AS click_count, count(*) AS ncity
               FROM by_city GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rk FROM by_product),
city_ranked AS (
  SELECT b.area, b.product_name, b.city_name, b.n, p.click_count,
    row_number() OVER (PARTITION BY b.area, b.product_name ORDER BY b.n DESC, b.city_name) AS crn
  FROM by_city b JOIN by_product p USING (area, product_name)
),
pct AS (
  SELECT *, (2 * n * 1000 + click_count) // (2 * click_count) AS tenths FROM city_ranked
),
remarks AS (
  SELECT area, product_name,
    string_agg(city_name || CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%', ', '
               ORDER BY crn) FILTER (WHERE crn <= 2) AS named,
    sum(n) FILTER (WHERE crn > 2) AS rest, max(click_count) AS total
  FROM pct GROUP BY 1, 2
)
SELECT r.area, r.product_name, r.click_count,
  CASE WHEN m.rest IS NULL THEN m.named
       ELSE m.named || ', other ' || CAST(((2 * m.rest * 1000 + m.total) // (2 * m.total)) // 10 AS VARCHAR)
            || '.' || CAST(((2 * m.rest * 1000 + m.total) // (2 * m.total)) % 10 AS VARCHAR) || '%' END
    AS city_remark
FROM ranked r JOIN remarks m USING (area, product_name)
WHERE r.rk <= 2
"""

WORD_COUNT_SQL = f"""
WITH {VALID_ACTIONS_SQL},
words AS (SELECT unnest(string_split(search_keyword, ' ')) AS word FROM actions WHERE search_keyword IS NOT NULL)
SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word
"""

KEYWORD_SEARCH_SQL = f"""
WITH {VALID_ACTIONS_SQL}
SELECT user_id, session_id, action_time, search_keyword FROM actions
WHERE contains(search_keyword, 'spark')
"""

"""Which members will pay soon, learned from what members did before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.plans.members import is_day

MEMBER = ["uid", "dn"]
FEATURES = ["age", "paid_days"]


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(is_day("dt") & (F.col("uid") != 0)).select(*MEMBER, F.to_date("dt", "yyyyMMdd").alias("day"))


def _history(members: DataFrame, payments: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Members registered by ``cutoff`` with what was known then, and whether they paid in the ``horizon`` days after it."""
    back = F.date_diff(F.lit(cutoff), F.col("day"))
    paid = payments.where(back >= -horizon).groupBy(*MEMBER).agg(F.max(back < 0).alias("paid"), F.count_if(back >= 0).alias("paid_days"))
    known = members.where(back >= 0).select(*MEMBER, F.log1p(back).alias("age")).join(paid, MEMBER, "left")
    return known.select(*MEMBER, F.coalesce("paid", F.lit(False)).alias("paid"), "age", F.log1p(F.coalesce("paid_days", F.lit(0))).alias("paid_days"))


def payer_forecast(registrations: DataFrame, payments: DataFrame, horizon: int = 3) -> DataFrame:
    """The chance that each member pays within ``horizon`` days of the cutoff, and whether it did.

    The cutoff lies ``horizon`` days before the latest payment day.  A logistic
    regression learns who paid in the ``horizon`` days that end at the cutoff
    from what was known before them (older spans would teach outdated habits),
    so nothing dated after the cutoff changes a probability.  Members are
    (uid, dn) with a registration on or before the cutoff; rows with uid 0 or
    without a calendar day are ignored.
    """
    spark = registrations.sparkSession
    paid_days = _dated(payments).distinct()
    members = _dated(registrations).groupBy(*MEMBER).agg(F.min("day").alias("day"))
    latest = paid_days.agg(F.max("day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "uid bigint, dn string, paid boolean, probability double")
    cutoff = latest - timedelta(horizon)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    now = vector.transform(_history(members, paid_days, cutoff, horizon))
    past = vector.transform(_history(members, paid_days.where(F.col("day") <= F.lit(cutoff)), cutoff - timedelta(horizon), horizon)).select(
        "features", F.col("paid").cast("double").alias("label"))
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(past)
        now = model.transform(now).withColumn("p", vector_to_array("probability")[1])
    else:
        now = now.withColumn("p", F.lit(float(share)))
    inside = F.least(F.greatest("p", F.lit(1e-6)), F.lit(1 - 1e-6))
    return now.select(*MEMBER, "paid", inside.alias("probability"))

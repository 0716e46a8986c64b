"""Aggregation building blocks with real logic beyond a single Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.functions import div_half_up, floor_div


def salted_count(df: DataFrame, keys: Sequence[str], salts: int = 3, salt_from: Sequence[str] | None = None,
                 out: str = "count") -> DataFrame:
    """Rows per key counted in two stages: per (key, salt), then per key.

    Useful where partial aggregation is unavailable (for example a stateful
    streaming count whose state for one hot key would live in one task):
    the first stage spreads a hot key over ``salts`` groups.  The salt is a
    hash of the row, so retries salt identically.
    """
    cols = list(salt_from or df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    partial = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").alias(out))


def sum_of_bucket_max(df: DataFrame, keys: Sequence[str], bucket: str, value: str, floor=None,
                      out: str = "total") -> DataFrame:
    """Per key (or globally with no keys): the sum over buckets of the bucket's largest value.

    ``floor`` raises every bucket maximum to at least that value.
    """
    per_bucket = df.where(F.col(value).isNotNull()).groupBy(*keys, bucket).agg(F.max(value).alias("_top"))
    if floor is not None:
        per_bucket = per_bucket.withColumn("_top", F.greatest("_top", F.lit(floor)))
    return per_bucket.groupBy(*keys).agg(F.sum("_top").alias(out))


def share_summary(labels_and_counts: Column, total: Column, top: int = 2, other: str = "other") -> Column:
    """Text naming the ``top`` largest labels with their percentage of ``total``.

    ``labels_and_counts`` is an array of structs ``(neg, label, n)`` sorted
    ascending (largest count first, then label).  Each shown label is written
    as label + percent with one decimal (half-up) + ``%``, joined by ``, ``;
    when there are more labels the remaining share follows as ``other``.
    """
    def pct(part):
        tenths = div_half_up(part * 1000, total)
        return F.concat(floor_div(tenths, 10).cast("string"), F.lit("."), (tenths % 10).cast("string"),
                        F.lit("%"))
    shown = F.slice(labels_and_counts, 1, top)
    named = F.array_join(F.transform(shown, lambda c: F.concat(c["label"], pct(c["n"]))), ", ")
    shown_sum = F.aggregate(shown, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    return F.when(F.size(labels_and_counts) > top,
                  F.concat(named, F.lit(f", {other} "), pct(total - shown_sum))).otherwise(named)


def integer_mean_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Per key, the mean of an integral column truncated to an integer (sum div count)."""
    agg = df.groupBy(*keys).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    trunc = F.when(F.col("_s") >= 0, floor_div("_s", "_c")).otherwise(-floor_div(-F.col("_s"), "_c"))
    return agg.where(F.col("_c") > 0).select(*keys, trunc.alias(out))

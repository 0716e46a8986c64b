"""Interval coverage: merging closed intervals and measuring new coverage.

Both need, for each interval in start order, the furthest end reached by the
intervals before it.  A single window per key would put a hot key in one
task, so each key's intervals are cut into buckets of ``bucket_width`` on the
start position: the running maximum is taken inside each (key, bucket), and
the maximum of all earlier buckets comes from a small per-bucket summary.
Ordering by start keeps every earlier bucket's intervals before the current
ones, so the result equals one ordered pass over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_cov_bucket"


def _with_reach(df: DataFrame, keys: Sequence[str], start: str, end: str, order: Sequence[str],
                bucket_width: int) -> DataFrame:
    """Add ``_reach``: the greatest ``end`` of rows before this one in ``order`` within ``keys``."""
    keys = list(keys)
    staged = df.withColumn(_BUCKET, F.floor(F.col(start) / F.lit(bucket_width)).cast("bigint"))
    local = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn("_local_reach", F.max(end).over(local))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (staged.groupBy(*keys, _BUCKET).agg(F.max(end).alias("_bucket_end"))
               .withColumn("_prev_reach", F.max("_bucket_end").over(earlier))
               .drop("_bucket_end"))
    return (staged.join(buckets, [*keys, _BUCKET], "left")
            .withColumn("_reach", F.greatest("_local_reach", "_prev_reach"))
            .drop("_local_reach", "_prev_reach"))


def new_coverage(df: DataFrame, keys: Sequence[str], start: str, end: str,
                 tiebreak: Sequence[str] = (), out: str = "new", bucket_width: int = 60) -> DataFrame:
    """Length of each row's [start, end] beyond the furthest ``end`` of earlier rows.

    Rows are ordered by (start, end, *tiebreak) within ``keys``; the first
    row's new length is ``end - start``.
    """
    staged = _with_reach(df, keys, start, end, [start, end, *tiebreak], bucket_width)
    reach = F.col("_reach")
    new = F.when(reach.isNull(), F.col(end) - F.col(start)).otherwise(
        F.greatest(F.lit(0), F.col(end) - F.greatest(F.col(start), reach)))
    return staged.withColumn(out, new.cast("bigint")).drop("_reach", _BUCKET)


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    bucket_width: int = 60) -> DataFrame:
    """Union of closed intervals per key, merging those that overlap or share an endpoint.

    Returns one row per merged interval: ``keys``, ``start``, ``end``.  An
    interval opens a new merged interval when it starts after the furthest
    end reached so far; numbering the openings gives each row its merged
    interval, with the count of openings in earlier buckets as offset.
    """
    keys = list(keys)
    staged = _with_reach(df.select(*keys, start, end), keys, start, end, [start, end], bucket_width)
    staged = staged.withColumn("_open", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1)
                               .otherwise(0))
    local = (Window.partitionBy(*keys, _BUCKET).orderBy(start, end)
             .rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy(*keys, _BUCKET).agg(F.sum("_open").alias("_opens"))
               .withColumn("_offset", F.coalesce(F.sum("_opens").over(earlier), F.lit(0)))
               .drop("_opens"))
    islands = (staged.withColumn("_local", F.sum("_open").over(local))
               .join(offsets, [*keys, _BUCKET], "left")
               .withColumn("_island", F.col("_local") + F.col("_offset")))
    return (islands.groupBy(*keys, "_island")
            .agg(F.min(start).alias("start"), F.max(end).alias("end"))
            .drop("_island"))

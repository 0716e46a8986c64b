"""Pairing each event with its successor inside a long, possibly hot, sequence.

A plain ``lead`` over ``Window.partitionBy(session)`` puts a whole session in
one task.  One automated user can own a large share of all events, so the
sequence is cut into time buckets: ``lead`` runs inside each
(sequence, bucket), and the last event of a bucket takes the first event of
the next non-empty bucket from a small per-bucket summary.  The result is
identical to one ordered pass over the whole sequence, while no task holds
more than one bucket of one sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(df: DataFrame, keys: Sequence[str], time_col: str,
                    tiebreak: Sequence[str], carry: Sequence[str],
                    bucket_seconds: int = 3600, prefix: str = "next_") -> DataFrame:
    """Add ``{prefix}{c}`` for every ``c`` in ``carry``: the value on the next row.

    Rows are ordered by ``time_col`` then ``tiebreak`` within ``keys``; the
    last row of a sequence gets NULLs.  Rows equal in every ordering column
    are interchangeable for the result only when they are equal in ``carry``
    too; callers include a unique or whole-row tie-breaker.
    """
    keys, tiebreak, carry = list(keys), list(tiebreak), list(carry)
    bucket = "_seq_bucket"
    order_cols = [time_col] + tiebreak
    staged = df.withColumn(
        bucket, F.floor(F.unix_micros(F.col(time_col).cast("timestamp")) / (bucket_seconds * 1_000_000)))

    within = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    nexts = {f"_n_{c}": F.lead(c).over(within) for c in carry}
    nexts["_is_last"] = F.lead(F.lit(True)).over(within).isNull()
    nexts["_is_first"] = F.lag(F.lit(True)).over(within).isNull()
    staged = staged.withColumns(nexts)

    # The first event of every (sequence, bucket) comes from the same window
    # output, so the input is read and shuffled once; the bridge holds one
    # row per bucket and pairs it with the following bucket's first event.
    following = Window.partitionBy(*keys).orderBy(bucket)
    bridge = (staged.where("_is_first")
              .select(*keys, bucket, F.struct(*[F.col(c) for c in carry]).alias("_first"))
              .withColumn("_next_first", F.lead("_first").over(following))
              .select(*keys, bucket, "_next_first"))

    joined = staged.join(bridge, on=[*keys, bucket], how="left")
    out = {}
    for c in carry:
        out[f"{prefix}{c}"] = F.when(F.col("_is_last"), F.col("_next_first")[c]).otherwise(F.col(f"_n_{c}"))
    return joined.withColumns(out).drop(bucket, "_is_last", "_is_first", "_next_first",
                                        *[f"_n_{c}" for c in carry])


def latest_before(events: DataFrame, marks: DataFrame, keys: Sequence[str], time_col: str, value: str,
                  bucket_width: int) -> DataFrame:
    """Add ``value`` of the latest mark at or before each event with the same ``keys``; NULL when there is none.

    ``time_col`` is a number in both inputs.  Of marks at one time the greatest
    ``value`` counts.  Keys are cut into buckets of ``bucket_width`` on the
    time: the latest mark is found within each bucket, and what earlier
    buckets end with comes from a small per-bucket summary, so a busy key is
    spread over many tasks.
    """
    keys = list(keys)
    both = (marks.select(*keys, time_col, F.col(value).alias("_mark"), F.lit(None).alias("_event"))
            .unionByName(events.select(*keys, time_col, F.lit(None).alias("_mark"), F.struct(*events.columns).alias("_event")))
            .withColumn("_at", F.floor(F.col(time_col) / F.lit(bucket_width))))
    local = Window.partitionBy(*keys, "_at").orderBy(time_col, F.col("_event").isNotNull(), "_mark")
    earlier = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    last = (both.groupBy(*keys, "_at").agg(F.max(F.when(F.col("_event").isNull(), F.struct(time_col, "_mark"))).alias("_last"))
            .select(*keys, "_at", F.last("_last", ignorenulls=True).over(earlier)["_mark"].alias("_before")))
    found = both.withColumn("_mark", F.last("_mark", ignorenulls=True).over(local)).where(F.col("_event").isNotNull())
    return found.join(last, [*keys, "_at"], "left").select("_event.*", F.coalesce("_mark", "_before").alias(value))

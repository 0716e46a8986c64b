"""Join building blocks: size-checked broadcast, salting for hot keys, range
lookups as equi-joins, keyed merges of running totals and co-grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.session import scratch_path


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that what follows computes it once.

    Unlike a cache it needs no release, and it never answers for source tables that have changed since.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lookup")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The side is written out first, so the size check and the join that follows
    read it once.  Above the bound the join falls back to a shuffle join
    (with adaptive skew handling), so a lookup that outgrows memory still works.
    """
    kept = _stored(df)
    return F.broadcast(kept) if within_rows(kept, max_rows) else kept


def broadcast_all_if_small(tables: dict[str, DataFrame], max_rows: int = 2_000_000) -> dict[str, DataFrame]:
    """``broadcast_if_small`` for several lookups, with all size checks in one job."""
    kept = {name: _stored(df) for name, df in tables.items()}
    sizes = None
    for name, df in kept.items():
        one = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        sizes = one if sizes is None else sizes.unionByName(one)
    bounded = {r["name"] for r in sizes.collect() if r["n"] <= max_rows} if sizes is not None else set()
    return {name: (F.broadcast(df) if name in bounded else df) for name, df in kept.items()}


def join_lookup(fact: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner",
                max_rows: int = 2_000_000) -> DataFrame:
    """Join a large ``fact`` to a lookup table, broadcasting the lookup behind a size check."""
    return fact.join(broadcast_if_small(lookup, max_rows), list(on), how)


def join_broadcast(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join copying ``dim`` to every task; only for a side whose size is bounded."""
    return fact.join(F.broadcast(dim), list(on), how)


def join_sort_merge(a: DataFrame, b: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Shuffle both sides on the keys and merge (never broadcast)."""
    return a.hint("merge").join(b.hint("merge"), list(on), how)


def hot_keys(df: DataFrame, on: Sequence[str], share: float = 0.01) -> list[int]:
    """Hashes of all keys that hold at least ``share`` of the rows, and perhaps of some rarer ones.

    One pass with a frequent-items sketch; never more than ``1 / share`` keys.
    """
    keys = df.select(F.xxhash64(*on).alias("key"))
    return sorted(keys.stat.freqItems(["key"], share).first()[0] or [])


def join_salted(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                salts: int = 100, hot_share: float = 0.01) -> DataFrame:
    """Join spreading the hot keys of ``fact`` over ``salts`` tasks each.

    Only keys with at least ``hot_share`` of the rows are spread, and only
    their rows of ``dim`` are copied.  The salt is a hash of the fact row, not
    a random number, so a retried task salts identically; identical rows share
    one, which keeps the result exact.  Join keys come from ``fact``, so
    unmatched rows keep them.
    """
    hot = F.xxhash64(*on).isin(hot_keys(fact, on, hot_share))
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(salts)).cast("int")
    salted = fact.withColumn("_salt", F.when(hot, spread).otherwise(0))
    copies = dim.withColumn("_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def join_semi(df: DataFrame, selected: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``selected`` (broadcast when ``selected`` is a bounded set)."""
    return df.join(F.broadcast(selected.select(*on).distinct()), list(on), "left_semi")


def merge_totals(history: DataFrame, delta: DataFrame, keys: Sequence[str],
                 value: str = "num") -> DataFrame:
    """Add ``delta`` counts to ``history`` counts per key; a key missing on one side counts 0.

    Keys match NULL-safely, so a NULL key is a value of its own.
    """
    h = history.select(*keys, F.col(value).alias("_h"))
    d = delta.select(*keys, F.col(value).alias("_d"))
    cond = None
    for k in keys:
        c = h[k].eqNullSafe(d[k])
        cond = c if cond is None else cond & c
    joined = h.join(d, cond, "full")
    return joined.select(*[F.coalesce(h[k], d[k]).alias(k) for k in keys],
                         (F.coalesce("_h", F.lit(0)) + F.coalesce("_d", F.lit(0))).alias(value))


def cogroup_lists(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str) -> DataFrame:
    """Per key found in either input: the sorted list of each side's values (empty when absent)."""
    la = a.groupBy(key).agg(F.array_sort(F.collect_list(a_value)).alias(f"{a_value}_list"))
    lb = b.groupBy(key).agg(F.array_sort(F.collect_list(b_value)).alias(f"{b_value}_list"))
    joined = la.join(lb, key, "full")
    ta = a.schema[a_value].dataType.simpleString()
    tb = b.schema[b_value].dataType.simpleString()
    return joined.select(key,
                         F.coalesce(f"{a_value}_list", F.array().cast(f"array<{ta}>")).alias(f"{a_value}_list"),
                         F.coalesce(f"{b_value}_list", F.array().cast(f"array<{tb}>")).alias(f"{b_value}_list"))


def join_ip_range(events: DataFrame, address: Column | str, ranges: DataFrame, start: str = "ip_start",
                  end: str = "ip_end", carry: Sequence[str] = ("province",), bin_bits: int = 16) -> DataFrame:
    """Attach the range holding each address, as an equi-join on address bins.

    A bare ``between`` join plans a nested loop.  Instead every range is
    listed under each ``2**bin_bits``-wide bin it touches, each address
    under its own bin, and the join matches the bin and then checks the
    bounds.  Ranges must not overlap; addresses in no range (or NULL) keep
    NULL for the ``carry`` columns.
    """
    addr = F.col(address) if isinstance(address, str) else address
    shift = 2 ** bin_bits
    binned = ranges.select(
        F.explode(F.sequence(F.floor(F.col(start) / shift).cast("bigint"),
                             F.floor(F.col(end) / shift).cast("bigint"))).alias("_bin"),
        F.col(start).alias("_start"), F.col(end).alias("_end"), *[F.col(c).alias(f"_r_{c}") for c in carry])
    keyed = events.withColumn("_addr", addr).withColumn("_bin", F.floor(F.col("_addr") / shift).cast("bigint"))
    cond = ((keyed["_bin"] == binned["_bin"]) & (keyed["_addr"] >= binned["_start"])
            & (keyed["_addr"] <= binned["_end"]))
    joined = keyed.join(binned, cond, "left")
    return joined.select(*[keyed[c] for c in events.columns],
                         *[F.col(f"_r_{c}").alias(c) for c in carry])

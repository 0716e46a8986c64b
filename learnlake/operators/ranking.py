"""Top-k selection: globally, per group, and by distinct value.

All forms end their ordering with a unique key where ties must not be
arbitrary.  Per-group top-k uses ``row_number``/``rank`` filters that Spark
plans as ``WindowGroupLimit``: each map task keeps only its own top k per
group before the shuffle, so a hot group never reaches one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a TakeOrderedAndProject, no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    method: str = "row_number", rank_col: str | None = None) -> DataFrame:
    """Rows ranked ``<= k`` within each group of ``keys``.

    ``method`` is ``row_number`` (exactly k rows), ``rank`` (ties share a
    rank, gaps follow) or ``dense_rank`` (ties share, no gaps).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, _RANKERS[method]().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def top_distinct_values(df: DataFrame, keys: Sequence[str], value: str, k: int,
                        descending: bool = True, rank_col: str = "rk") -> DataFrame:
    """Rows whose ``value`` is among the ``k`` best distinct values of their group.

    The dense rank is computed over the distinct ``(keys, value)`` pairs (a
    partial aggregate shrinks them before the shuffle) and joined back, so
    no task ever holds a whole group of rows.  Rows with a NULL value are
    dropped.  Adds ``rank_col`` (int).
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    best = top_k_per_group(values, keys, [order], k, method="dense_rank", rank_col=rank_col)
    best = best.withColumn(rank_col, F.col(rank_col).cast("int"))
    return df.join(best, on=[*keys, value], how="inner")

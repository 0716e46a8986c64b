"""A user-defined mean aggregate, registered for SQL.

``user_mean(x)`` is a grouped-aggregate Pandas UDF (Arrow batches, no
per-row Python).  Python aggregates have no partial (map-side) phase, so the
pipeline form first collapses rows to distinct (group, value) pairs with a
built-in count and then applies the weighted form ``user_weighted_mean(x,
w)``: a hot group reaches Python as one row per distinct value instead of
one row per input row, and the result is the same mean.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def user_mean(values: pd.Series) -> float:
    """Arithmetic mean of integral values as a double (NULLs ignored)."""
    v = values.dropna()
    if v.empty:
        return None
    return float(int(v.astype("int64").sum())) / len(v) if len(v) else None


@F.pandas_udf(T.DoubleType())
def user_weighted_mean(values: pd.Series, weights: pd.Series) -> float:
    """Mean of integral values each repeated ``weights`` times (NULL values ignored)."""
    keep = values.notna()
    v, w = values[keep].astype("int64"), weights[keep].astype("int64")
    n = int(w.sum())
    if n == 0:
        return None
    return float(int((v * w).sum())) / n


def register_user_mean(spark: SparkSession) -> None:
    """Make ``user_mean(x)`` and ``user_weighted_mean(x, w)`` callable from SQL."""
    spark.udf.register("user_mean", user_mean)
    spark.udf.register("user_weighted_mean", user_weighted_mean)


def mean_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per ``key`` through the registered aggregate, after pre-aggregation."""
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_w"))
    return pairs.groupBy(key).agg(user_weighted_mean(F.col(value), F.col("_w")).alias(out))

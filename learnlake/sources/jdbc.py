"""Relational database reads and writes through Spark's JDBC source.

The driver jar for the database must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc_range(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, slices: int,
                    properties: Mapping[str, str] | None = None, custom_schema: str | None = None) -> DataFrame:
    """Rows with ``lo <= column <= hi``, read in ``slices`` parallel range queries.

    Spark's bounds only decide how the range is split, not which rows are
    read, so the inclusive range is also applied as a filter (pushed into
    each slice's query).  ``custom_schema`` overrides column types on read.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", lo).option("upperBound", hi + 1)
              .option("numPartitions", slices))
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    for k, v in dict(properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(column).between(lo, hi))


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               properties: Mapping[str, str] | None = None, partitions: int | None = None,
               mode: str = "append") -> None:
    """Insert ``df`` into ``table`` in parallel; ``column_types`` declares the created table's types."""
    out = df.repartition(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in dict(properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

"""Loading raw feeds into typed detail tables with a quarantine.

For each feed the lines are parsed once and persisted (memory and disk;
lost blocks are recomputed from the landing table if an executor goes),
then the accepted rows are written to the feed's detail table, the rejected
lines to the shared quarantine table, and the line counts are taken from the
same parse.  All writes replace only the partitions they hold, so reloading
a day never duplicates it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.functions import decode_regsource, mask_phone
from learnlake.sources import feeds as fd
from learnlake.sources.files import bucketed_table, ensure_database, table_at, write_bucketed, write_partitioned

COUNT_SCHEMA = "feed string, lines bigint, accepted bigint, rejected bigint"

# Per-feed column derivations applied to accepted rows before they are stored.
DERIVED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "member": lambda df: df.withColumn("phone", mask_phone("phone")),
    "registration": lambda df: df.select(
        "uid", "appkey", "appregurl", "bdp_uuid", "createtime", "isranreg", "regsource",
        decode_regsource("regsource").alias("regsourcename"), "websiteid", "dt", "dn"),
}

# Feeds also stored bucketed by order id, for shuffle-free order joins.
BUCKETED = {"cart": ("orderid", 10), "course_payment": ("orderid", 10)}


def table_path(warehouse: str, layer: str, name: str) -> str:
    return os.path.join(warehouse, layer, name)


def load_feeds(spark: SparkSession, specs: Sequence[fd.FeedSpec], landing: Mapping[str, DataFrame],
               warehouse: str, layer: str = "dwd", source: str = "landing") -> DataFrame:
    """Load every feed in ``specs`` and return one count row per feed.

    ``source`` names the landing folder.  Rejected lines are kept by feed and
    source, so a reload replaces its own and leaves those of other days.
    """
    counts = []
    for spec in specs:
        parsed = fd.parse_feed(fd.feed_lines(landing[spec.table], spec), spec)
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = DERIVED.get(spec.name, lambda df: df)(fd.accepted_rows(parsed, spec))
            write_partitioned(accepted, table_path(warehouse, layer, spec.name), spec.partition_by)
            if spec.name in BUCKETED:
                key, n = BUCKETED[spec.name]
                ensure_database(spark, layer, os.path.join(warehouse, layer))
                write_bucketed(accepted, f"{layer}.{spec.name}",
                               table_path(warehouse, layer, f"{spec.name}_bucketed"), n, key, spec.partition_by)
            rejected = fd.rejected_rows(parsed, spec).withColumn("source", F.sha2(F.lit(source), 256).substr(1, 16))
            write_partitioned(rejected, table_path(warehouse, layer, "quarantine"), ["feed", "source"])
            counts.append(tuple(fd.line_counts(parsed, spec).first()))
        finally:
            parsed.unpersist()
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def bucketed_name(warehouse: str, name: str, layer: str = "dwd") -> str:
    """The catalog name of a feed's table in buckets."""
    return table_at(f"{layer}.{name}", table_path(warehouse, layer, f"{name}_bucketed"))


def read_bucketed(spark: SparkSession, warehouse: str, name: str, layer: str = "dwd") -> DataFrame:
    """A feed's table in buckets, as ``load_feeds`` stored it under ``warehouse``."""
    spec, (key, n) = fd.ALL_FEEDS[name], BUCKETED[name]
    columns = T.StructType.fromDDL(", ".join(f"`{f.name}` {f.spark_type}" for f in spec.fields))
    ensure_database(spark, layer, os.path.join(warehouse, layer))
    table = bucketed_table(spark, f"{layer}.{name}", table_path(warehouse, layer, f"{name}_bucketed"), columns, n, key, spec.partition_by)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def read_detail(spark: SparkSession, warehouse: str, name: str, layer: str = "dwd") -> DataFrame:
    """A stored detail table; partition filters on ``dt``/``dn`` prune folders.

    Feed tables are read with their declared schema, so ``dt`` stays text
    instead of being inferred as a number from the folder names.
    """
    reader = spark.read
    if name in fd.ALL_FEEDS:
        spec = fd.ALL_FEEDS[name]
        ddl = ", ".join(f"`{f.name}` {f.spark_type}" for f in spec.fields)
        if name == "registration":
            ddl = ddl.replace("`regsource` string", "`regsource` string, `regsourcename` string")
        reader = reader.schema(ddl)
    elif name == "quarantine":
        reader = reader.schema("feed string, line string")
    return reader.parquet(table_path(warehouse, layer, name))


def feed_counts(landing: Mapping[str, DataFrame], specs: Sequence[fd.FeedSpec]) -> DataFrame:
    """Line counts per feed without writing anything (one parse per feed)."""
    frames = [fd.line_counts(fd.parse_feed(fd.feed_lines(landing[s.table], s), s), s) for s in specs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("feed"), "lines", "accepted", "rejected")


# The same line counts in DuckDB SQL over the landing tables.
MEMBER_DETAIL_LOAD_SQL = fd.feed_counts_sql(fd.MEMBER_FEEDS)
EXAM_DETAIL_LOAD_SQL = fd.feed_counts_sql(fd.EXAM_FEEDS)
SALES_DETAIL_LOAD_SQL = fd.feed_counts_sql(fd.SALE_FEEDS)

"""File and catalog-table sources and sinks.

Thin, named uses of Spark's own readers and writers, with the options the
warehouse relies on: dynamic partition overwrite, bucketing, compaction into
few files, and round trips through CSV, ORC, text and merged-schema Parquet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for NULL in delimited text, where empty text is a value.
CSV_NULL = "\\N"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with a schema inferred from (a sample of) the data; bad lines land in ``_corrupt_record``."""
    return (spark.read.option("samplingRatio", sampling_ratio)
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             widen_integers: bool = True) -> DataFrame:
    """Delimited text with a header line and inferred types.

    Spark infers 32-bit integers for small whole numbers; ``widen_integers``
    reads every whole-number column as 64-bit so ids keep one type whatever
    their size.
    """
    df = spark.read.option("sep", sep).option("header", header).option("nullValue", CSV_NULL).option("inferSchema", True).csv(path)
    if widen_integers:
        df = df.select(*[F.col(f.name).cast("bigint") if isinstance(f.dataType, (T.IntegerType, T.ShortType,
                                                                                    T.ByteType))
                         else F.col(f.name) for f in df.schema.fields])
    return df


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    df.write.mode("overwrite").option("sep", sep).option("header", header).option("nullValue", CSV_NULL).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def scan_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with differing columns read as one table; ``key=value`` folders become columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def write_orc(df: DataFrame, path: str, bloom_columns: Sequence[str] = (),
              dictionary_threshold: float = 1.0) -> None:
    """ORC files with bloom filters on ``bloom_columns``; a threshold of 1.0 always allows dictionaries."""
    writer = df.write.mode("overwrite").option("orc.dictionary.key.threshold", dictionary_threshold)
    if bloom_columns:
        writer = writer.option("orc.bloom.filter.columns", ",".join(bloom_columns))
    writer.orc(path)


def write_text(df: DataFrame, path: str, column: str = "value") -> None:
    """One text line per row from a single string column."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write by row-chosen folders, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_day(df: DataFrame, path: str, dt: str) -> None:
    """Replace all sites of business day ``dt``, also those that ``df`` no longer has, in a table by (dt, dn)."""
    (df.where(F.col("dt") == dt).drop("dt").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("dn").parquet(f"{path}/dt={dt}"))


def write_compacted(df: DataFrame, path: str, partition_by: Sequence[str], files_per_partition: int = 4,
                    codec: str = "zstd") -> None:
    """Few, large, compressed files: at most ``files_per_partition`` files per output partition.

    Rows are hash-spread over ``files_per_partition`` slots within each
    partition value and shuffled on (partition, slot), so every slot lands in
    one task and writes one file; a hot day is still split over that many
    tasks.
    """
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    laid = df.repartition(*[F.col(c) for c in partition_by], slot)
    (laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
     .partitionBy(*partition_by).parquet(path))


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def table_at(name: str, path: str) -> str:
    """A catalog name for the table over ``path``: ``name`` and a hash of the path, so each warehouse has its own."""
    return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def bucketed_table(spark: SparkSession, name: str, path: str, columns: T.StructType, buckets: int, key: str,
                   partition_by: Sequence[str] = ()) -> str:
    """Declare a bucketed, sorted table over ``path`` and return its catalog name."""
    table = table_at(name, path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet {parts} "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return table


def write_bucketed(df: DataFrame, name: str, path: str, buckets: int, key: str, partition_by: Sequence[str] = ()) -> str:
    """Fill a bucketed table over ``path``, replacing the partitions written; returns its catalog name.

    Two tables bucketed alike join on ``key``, alone or with other columns,
    without a shuffle.  Rows are dealt by bucket first, so each bucket of a
    partition is one file.
    """
    spark = df.sparkSession
    table = bucketed_table(spark, name, path, df.schema, buckets, key, partition_by)
    ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*ordered).repartition(buckets, key).write.insertInto(table, overwrite=True)
    if partition_by:  # partitions that an earlier session wrote
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def table_append(df: DataFrame, table: str) -> None:
    """Add rows to a catalog table, matching its columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)


def table_overwrite(df: DataFrame, table: str) -> None:
    """Replace the partitions of a catalog table that ``df`` holds (the whole table if unpartitioned)."""
    spark = df.sparkSession
    target = spark.table(table).columns
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*target).write.insertInto(table, overwrite=True)


def managed_table_roundtrip(df: DataFrame, table: str) -> int:
    """Create a managed table, bulk-load ``df``, scan it, drop it; returns the rows scanned."""
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet")
    df.createOrReplaceTempView(f"_{table}_source")
    spark.sql(f"INSERT INTO {table} SELECT * FROM _{table}_source")
    scanned = spark.table(table).count()
    spark.sql(f"DROP TABLE {table}")
    spark.catalog.dropTempView(f"_{table}_source")
    return scanned


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register a table over existing files; dropping it later keeps the files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
    return spark.table(table)


def sql_on_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files directly, without registering a table."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; any other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise

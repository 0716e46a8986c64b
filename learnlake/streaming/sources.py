"""Stream sources: message-queue records and text lines.

``stream_topic`` gives the same columns as stored records (topic,
kafka_partition, kafka_offset, ts, value) whether it reads a Kafka topic or
a folder of record files, so every parser and metric applies unchanged.
The Kafka connector is not bundled with Spark; on a cluster add the
``spark-sql-kafka`` package.  Progress (offsets, or files seen) lives in the
query's checkpoint, which is what makes a restart resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.sources.topics import RECORD_SCHEMA


def stream_topic(spark: SparkSession, source: str = "kafka", path: str | None = None,
                 topics: Sequence[str] = (), max_per_trigger: int | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Records as a streaming DataFrame.

    ``source='kafka'`` subscribes to ``topics`` (``options`` carries
    ``kafka.bootstrap.servers`` and may override ``startingOffsets``, which
    defaults to the earliest offsets when nothing is saved);
    ``max_per_trigger`` caps the records per batch.  Any file format
    (``parquet``, ``json``...) reads new files of ``path`` instead, capping
    the files per batch.
    """
    opts = dict(options or {})
    if source == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", ",".join(topics))
                  .option("startingOffsets", opts.pop("startingOffsets", "earliest")))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.options(**opts).load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").cast("timestamp_ntz").alias("ts"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(RECORD_SCHEMA).format(source).options(**opts)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    records = reader.load(path)
    return records.where(F.col("topic").isin(list(topics))) if topics else records


def stream_lines(spark: SparkSession, source: str = "socket", path: str | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Text lines (column ``value``) from a socket (``host``/``port`` options) or new text files of ``path``."""
    if source == "socket":
        return spark.readStream.format("socket").options(**dict(options or {})).load()
    return spark.readStream.format("text").options(**dict(options or {})).load(path)

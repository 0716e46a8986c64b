"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    What follows starts from files that every executor can read, so a lost
    executor costs only its running tasks, and the work before is done once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def with_ids(docs: DataFrame, ids: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``docs`` (id, text) whose id is in ``ids``, and a few others.

    A filter of fixed size goes to every task, so that a join with few ids
    moves few texts.  The join must follow, since ids can share a bit.
    """
    spark = docs.sparkSession
    place = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(1 << bits))
    pages = ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    size = 1 << 12  # bytes of a page
    found = bytearray(1 << bits - 3)
    for r in pages.toLocalIterator():
        found[(r["page"] - 1) * size:r["page"] * size] = r["bits"]
    sent = spark.sparkContext.broadcast(bytes(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            at = batch.column("place").to_numpy(zero_copy_only=False)
            yield batch.select(["id", "text"]).filter(pa.array((known[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
    where = F.pmod(F.xxhash64("id"), F.lit(1 << bits))
    return docs.filter("id is not null").select("id", "text", where.alias("place")).mapInArrow(run, "id long, text string")

"""Document lengths in flat token files that have no index.

A flat file is one run of token ids in which an end-of-document id closes each
document.  Files are read in blocks; each block is searched for that id at
once, and a prefix sum over the blocks' separator counts tells which document
a block begins in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.tables import saved

BLOCK_TOKENS = 1 << 20


def read_blocks(spark: SparkSession, path: str, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The flat files under ``path`` as (file, block, ids), each block read by its byte range.

    Executors read through Arrow's file systems, which know local, S3, GCS and
    HDFS addresses.  ``ids`` holds the block's bytes.
    """
    size = block_tokens * np.dtype(dtype).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for name, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, place = fs.FileSystem.from_uri(name)
                with system.open_input_file(place) as f:
                    data = f.read_at(min(size, f.size() - block * size), block * size)
                yield pa.RecordBatch.from_pydict({"file": [name], "block": pa.array([block], pa.int64()), "ids": [data]})

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    blocks = files.select(F.regexp_replace("path", "^file:/+", "file:///").alias("file"),
                          F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))
    return blocks.repartition("file", "block").mapInArrow(read, "file string, block long, ids binary")


def document_lengths(blocks: DataFrame, separator: int, dtype: str = "uint16") -> DataFrame:
    """Tokens of each document in flat files, without its separator.

    ``blocks`` holds (file, block, ids): the file's bytes, cut anywhere between
    two ids and numbered in order.  Returns (file, document, n_tokens) with
    documents numbered from 0 in each file.

    * Two separators in a row close an empty document, which counts 0 tokens.
    * Ids after a file's last separator are an unfinished document and are counted; nothing after it is none.
    * Null and empty blocks hold no ids.  Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = batch.column(2)[i].as_buffer() or b""
                ids = np.frombuffer(data, dtype)
                ends = np.flatnonzero(ids == separator)
                sizes = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
                n = len(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(batch.column(0)[i], n), pa.repeat(batch.column(1)[i], n), pa.array(np.arange(n)),
                    pa.array(sizes), pa.array(np.arange(n) < n - 1)], names=["file", "block", "nth", "n", "closed"])

    pieces = saved(blocks.select("file", F.col("block").cast("long"), "ids").mapInArrow(
        scan, "file string, block long, nth long, n long, closed boolean"), "document-pieces")
    order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("file", "block").agg(F.max("nth").alias("separators")).select(
        "file", "block", F.coalesce(F.sum("separators").over(order), F.lit(0)).alias("before"))
    return (pieces.join(before, ["file", "block"])
            .groupBy("file", (F.col("before") + F.col("nth")).alias("document"))
            .agg(F.sum("n").alias("n_tokens"), F.max("closed").alias("closed"))
            .filter("closed or n_tokens > 0").select("file", "document", "n_tokens"))

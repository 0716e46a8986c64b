"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  ``run`` writes each stage's result to
the shared checkpoint folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import decontamination, line_dedup, ngram_join, piece_codec, quality_rules
from learnlake.llm.tables import corpus_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    judged = quality_rules.judge_quality(docs, corpus_table(spark, tables_dir, "labels"), keep=others)
    return judged.filter("kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents of which nothing is left."""
    # A filter on the new text would move below the step that makes it and cut every text anew for each line, but not past an explode.
    short = line_dedup.remove_repeated_chunks(docs)
    short = short.select(F.explode(F.array(F.struct(*short.columns))).alias("row")).select("row.*")
    gone = (F.col("n_chunks_removed") > 0) & (F.btrim("text", F.lit(" \t\r\n")) == "")
    return short.filter(~F.coalesce(gone, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id, and of equal rows one."""
    groups = ngram_join.ngram_components(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_anti").select(*docs.columns)
    twice = saved(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if not twice.take(1):
        return kept
    return kept.join(twice, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(twice, "doc_id", "left_semi").select(*docs.columns).distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.leaked_items(docs, corpus_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's piece ids and their number."""
    tokens = piece_codec.encode(docs, piece_codec.load_vocabulary(piece_codec.default_model()))
    return tokens.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

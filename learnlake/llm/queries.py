"""Each corpus operator applied to its table; every function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import (decontamination, license_scan, line_dedup, ngram_join, packing, page_text, personal_data, phrases, piece_codec,
                           quality_rules, toxicity)
from learnlake.llm.tables import corpus_table


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    return ngram_join.ngram_components(corpus_table(spark, tables_dir, "documents"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.leaked_items(corpus_table(spark, tables_dir, "documents"),
                                        corpus_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.scan_licenses(corpus_table(spark, tables_dir, "documents"), license_scan.notice_templates(spark))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the multi-line passages that other documents already hold."""
    docs = corpus_table(spark, tables_dir, "documents")
    return line_dedup.remove_repeated_chunks(docs).select("doc_id", "text", "n_chunks_removed")


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    vocabulary = piece_codec.load_vocabulary(piece_codec.default_model())
    tokens = piece_codec.encode(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return piece_codec.decode(tokens, vocabulary).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 token ids."""
    vocabulary = piece_codec.load_vocabulary(piece_codec.default_model())
    return packing.pack_texts(corpus_table(spark, tables_dir, "documents"), vocabulary)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return quality_rules.judge_quality(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.score_toxicity(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(corpus_table(spark, tables_dir, "pages"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most closely tied phrases of each language."""
    return phrases.mine_collocations(corpus_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what the fixed patterns find."""
    found = personal_data.find_personal_data(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("exact", 256).alias("base_sha256"), "spans")

"""Licence notices inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.decontamination import item_sketches, send_if_small
from learnlake.llm.license_notices import NOTICES
from learnlake.llm.shingles import explode_shingles, word_array
from learnlake.llm.tables import saved


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license_id, text)."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def _notice_words(text: str) -> Column:
    """Words of ASCII letters and digits, so that punctuation and comment marks don't matter."""
    return word_array(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.75) -> DataFrame:
    """Licence notices found in each document.

    ``templates`` holds (license_id, text).  Returns (id_col, license_id,
    first_word, last_word, containment), one row per document and licence: the
    passage that holds the largest share of one of the licence's notices, the
    earliest one if several do, with at least ``threshold`` of the notice's
    five-word shingles.  Licences share much of their wording: where notices of
    several match overlapping passages, only the one counts that has the most
    shingles found after those not found are subtracted, and of equal ones the
    licence that sorts first.

    * Null, empty and short texts, templates under five words and null ids match nothing.
    * Rows that repeat an id count as one document.
    * Other columns are ignored, whatever their names.

    Each template has one MinHash band for every shingle a match may lack and
    one more, so a window that holds the notice always shares a band with it.
    Windows overlap by half and are twice as long as the template, so every
    passage of its length lies within one; only windows with a shared band are
    compared exactly.
    """
    words = _notice_words("text")
    named = templates.filter("license_id is not null").select("license_id", "text").withColumn("item_id", F.xxhash64("license_id", "text"))
    own = saved(explode_shingles(named.select("license_id", "item_id", "text"), words)
                .select("license_id", "item_id", "shingle").distinct(), "notice-shingles")
    sizes = own.groupBy("item_id").agg(F.count("*").alias("size"))
    bands = saved(item_sketches(own, threshold).join(sizes, "item_id"), "notice-bands")

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    hits = explode_shingles(texts.select("doc", words.alias("words")), F.col("words")).join(send_if_small(bands), "shingle")
    half = F.floor(F.col("at") / F.col("size"))
    # Window w covers the shingles w * size to (w + 2) * size - 1.
    windows = (hits.withColumn("window", F.explode(F.array(half - 1, half))).filter("window >= 0 or at < size")
               .withColumn("start", F.greatest(F.col("window"), F.lit(0)) * F.col("size"))
               .select("doc", "item_id", "size", "start",
                       F.expr("slice(words, cast(start + 1 as int), cast(2 * size + 4 as int))").alias("words")).distinct())
    shared = (explode_shingles(windows, F.col("words")).join(send_if_small(own), ["item_id", "shingle"])
              .groupBy("doc", "license_id", "item_id", "size", "start", "words")
              .agg(F.count_distinct("shingle").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
              .filter(F.col("n") >= F.lit(threshold) * F.col("size")))
    found = shared.select("doc", "license_id", (F.col("n") / F.col("size")).alias("share"), (2 * F.col("n") - F.col("size")).alias("score"),
                          (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + 4).alias("last"))
    # No passage is longer than a window, so rivals begin within its length; templates bound their number.
    reach = 2 * (sizes.agg(F.max("size")).first()[0] or 0) + 4
    near = Window.partitionBy("doc").orderBy("first").rangeBetween(-reach, reach)
    rivals = F.collect_set(F.struct("license_id", "score", "first", "last")).over(near)
    beaten = F.expr("""exists(rivals, r -> r.license_id <> license_id and r.first <= last and r.last >= first
                              and (r.score > score or r.score = score and r.license_id < license_id))""")
    best = F.struct("share", (-F.col("first")).alias("first"), "last")
    return found.withColumn("rivals", rivals).filter(~beaten).groupBy("doc", "license_id").agg(F.max(best).alias("best")).select(
        F.col("doc").alias(id_col), "license_id", (-F.col("best.first")).alias("first_word"),
        F.col("best.last").alias("last_word"), F.col("best.share").alias("containment"))

"""Toxicity scores from boosted trees over dense text features.

The lexicon is learned: beginnings of words that labelled toxic documents use
and others don't, so inflected and compound insults of any language count.
Trees see densities and rates only, and an isotonic fit turns their output
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm import wordhash
from learnlake.llm.tables import saved

# Lengths in bytes of the word beginnings that are learned; shorter words count whole.
STEMS = (4, 5, 6, 8)
# Pronouns of the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton",
                 "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
NEAR = 5  # words
FEATURES = ["insults", "insult_density", "insult_kinds", "near_person", "person_density", "capital_share", "mark_share",
            "symbol_share", "mixed_share"]

_BYTE = np.arange(256)
_UPPER, _DIGIT = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_MARK, _SYMBOL = np.isin(_BYTE, list(b"!?")), np.isin(_BYTE, list(b"@#$%*&_+"))
# Digits and symbols that stand for letters in disguised words.
_PLAIN = wordhash.lower_table()
for _a, _b in zip(b"0134578@$", b"oieastbas", strict=True):
    _PLAIN[_a] = _b


def _stems(words: wordhash.Words) -> list[np.ndarray]:
    """A hash of each word's first bytes, for every length in STEMS, without leading punctuation and disguise."""
    data = _PLAIN[words.data]
    starts = words.starts + (~(_LETTER | _DIGIT)[words.data[words.starts]] & (words.ends - words.starts > 1)) if len(words.starts) else words.starts
    return [wordhash.hash_spans(data, starts, np.minimum(starts + n, words.ends)) for n in STEMS]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and all documents by word beginning, from (toxic, text)."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for at, to, data, offsets in wordhash.text_slices(batch.column(1)):
            words = wordhash.find_words(data, offsets)
            owners = words.owners()
            for stems in _stems(words):
                _, first = np.unique(wordhash.mix(stems + owners.astype(np.uint64)), return_index=True)
                keys, number = np.unique(stems[first], return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array(np.bincount(number, toxic[at:to][owners[first]], len(keys)).astype(np.int64)),
                    pa.array(np.bincount(number, minlength=len(keys)))], names=["stem", "toxic", "docs"])


def learn_lexicon(sample: DataFrame, size: int = 5_000, purity: float = 0.9) -> np.ndarray:
    """Hashes of the word beginnings that mark toxic documents in ``sample`` (toxic, text).

    They stand in toxic documents ``purity`` of the time, and in at least three
    and one in a hundred of them; the ``size`` most frequent are used.
    """
    n = sample.filter("toxic = 1").count()
    found = (sample.select("toxic", "text").mapInArrow(_stem_counts, "stem long, toxic long, docs long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
             .filter((F.col("toxic") >= max(3, n / 100)) & (F.col("toxic") >= purity * F.col("docs")))
             .orderBy(F.desc("toxic"), "stem").limit(size).select("stem").toPandas())
    return np.sort(found["stem"].to_numpy(np.int64).view(np.uint64))


def _features(lexicon: np.ndarray):
    """Replace the last column, the text, by FEATURES."""
    person = np.sort(wordhash.hash_texts(SECOND_PERSON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in wordhash.text_slices(batch.column(batch.num_columns - 1)):
                words = wordhash.find_words(data, offsets)
                sums = lambda flags, cuts=words.offsets: wordhash.sums(flags, cuts)
                insult, kind = np.zeros(len(words.starts), bool), np.zeros(len(words.starts), np.uint64)
                for stems in _stems(words):
                    hit = np.isin(stems, lexicon)
                    kind = np.where(hit & ~insult, stems, kind)
                    insult |= hit
                you = np.isin(words.hashes(lower=True), person)
                seen = np.concatenate([[0], np.cumsum(you)])
                i, own = np.arange(len(you)), words.owners()
                low, high = np.maximum(i - NEAR, words.offsets[:-1][own]), np.minimum(i + NEAR + 1, words.offsets[1:][own])
                _, first = np.unique(wordhash.mix(kind[insult] + own[insult].astype(np.uint64)), return_index=True)
                n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
                inner = wordhash.sums(_DIGIT[data] | _SYMBOL[data], np.append(words.starts, len(data))) if len(words.starts) else own
                lettered = wordhash.sums(_LETTER[data], np.append(words.starts, len(data))) if len(words.starts) else own
                made = [sums(insult), sums(insult) / n, np.bincount(own[insult][first], minlength=to - at),
                        sums(insult & (seen[high] > seen[low])), sums(you) / n,
                        wordhash.sums(_UPPER[data], offsets) / np.maximum(wordhash.sums(_LETTER[data], offsets), 1),
                        wordhash.sums(_MARK[data], offsets) / size, wordhash.sums(_SYMBOL[data], offsets) / size,
                        sums((inner > 0) & (lettered > 0)) / n]
                yield pa.RecordBatch.from_arrays([*[c.slice(at, to - at) for c in batch.columns[:-1]],
                                                  *[pa.array(m.astype(np.float64)) for m in made]],
                                                 names=[*batch.schema.names[:-1], *FEATURES])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   fit_rows: int = 10_000) -> DataFrame:
    """The probability that each document is toxic.

    ``labels`` holds (doc_id, toxic) with 1 for toxic documents.  Returns
    (id_col, held_out, score, predicted), one row per row of ``docs``.

    * Documents whose ``crc32`` of the id, taken as text, divides by 5 are held out: their labels are never used.
    * At most ``fit_rows`` labelled documents are learned from, chosen by a hash of their id; equal texts count once.
      Three quarters of them fit the lexicon and the trees, the others the calibration.
    * Null and empty texts, null ids and repeated rows are scored like all others; a null id counts as not held out.
    * Without labels of both kinds, every score is the share of toxic documents among the labels, or 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fold = lambda c: F.crc32(F.col(c).cast("string")) % 5
    held = F.coalesce(fold("id") == 0, F.lit(False)).alias("held_out")
    marks = (labels.filter("toxic is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
             .filter(fold("id") != 0).orderBy(F.xxhash64("id")).limit(fit_rows))
    sample = saved(rows.join(F.broadcast(marks), "id").groupBy(F.xxhash64("text").alias("hash"))
                   .agg(F.min(F.struct("id", "toxic", "text")).alias("r")).select("r.*"), "labelled-texts")
    kinds = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(kinds) < 2:
        share = float(max(kinds, default=0))
        return rows.select(F.col("id").alias(id_col), held, F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))

    calibrating = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    lexicon = learn_lexicon(sample.filter(~calibrating))
    columns = ", ".join(f"{f} double" for f in FEATURES)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = saved(vector.transform(sample.select("toxic", calibrating.alias("calibrating"), "text").mapInArrow(
        _features(lexicon), f"toxic int, calibrating boolean, {columns}")).select("toxic", "calibrating", "features")
        .coalesce(2), "labelled-features")
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=9).fit(
        known.filter("not calibrating"))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        raw(known.filter("calibrating")).select("raw", F.col("toxic").cast("double").alias("toxic")))
    features = vector.transform(rows.select("id", "text").mapInArrow(_features(lexicon), f"id {docs.schema[id_col].dataType.simpleString()}, {columns}"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return curve.transform(raw(features).select("id", "raw")).select(
        F.col("id").alias(id_col), held, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

"""Phrases whose words stand together more often than each part would suggest.

Phrases are mined by partitioning.  A phrase with ``min_count`` occurrences has
its share of them in at least one of ``SHARDS`` shards, so each shard is first
mined completely at that lower support, and the union of what is frequent in
some shard is then counted exactly over all texts.

Shards are mined by hashed counters and the union is kept as a bit filter of
fixed size, without bits that all shards together hold too rarely.  Phrases
that share a bit can only add candidates, never lose one; the exact count is
over the phrases' own text.  ``FILTER_BITS`` suits some gigabytes of text; far
larger corpora need more bits for the filter to spare them work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm import wordhash
from learnlake.llm.tables import saved

SHARDS = 8
WIDEST = 3  # words
FILTER_BITS, PARTS = 27, 64
_SLICE_BYTES = 1 << 19  # of text at a time; all runs of a slice take about 60 times as much
_PART_BITS = FILTER_BITS - PARTS.bit_length() + 1

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, first all low bytes, then all higher ones, which are mostly 0 and compress away."""
    return np.diff(numbers, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(blob: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view("<u4").ravel())


class Grams:
    """All runs of one to WIDEST words within the pieces of a slice of texts.

    ``text`` holds the lower-cased words with one space after each, so every
    run is one span of it.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        gap = _GAP[data]
        first, last = ~gap, ~gap
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts], last[cuts - 1] = ~gap[cuts], ~gap[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sizes = ends - starts + 1
        self.at = np.concatenate([[0], np.cumsum(sizes)])
        self.text = np.full(self.at[-1], 0x20, np.uint8)
        self.text[np.arange(self.at[-1] - len(starts)) + np.repeat(np.arange(len(starts)), sizes - 1)] = wordhash.lower_table()[data[~gap]]
        self.owner = np.searchsorted(offsets, starts, "right") - 1
        piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts] + self.owner
        self.runs = []  # first word and number of words of each run
        for width in range(1, WIDEST + 1):
            n = max(len(starts) - width + 1, 0)
            self.runs.append((np.flatnonzero(piece[:n] == piece[width - 1:]) if n else np.zeros(0, np.int64), width))
        self.salt = wordhash.mix(langs)

    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash of language and words, first byte, byte after the last) of every run."""
        begin = np.concatenate([self.at[i] for i, _ in self.runs])
        end = np.concatenate([self.at[i + w] - 1 for i, w in self.runs])
        owner = np.concatenate([self.owner[i] for i, _ in self.runs])
        return wordhash.mix(wordhash.hash_spans(self.text, begin, end) ^ self.salt[owner]), begin, end


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[Grams, pa.Array]]:
    """The runs of each slice of (lang, text), and its languages."""
    for at, to, data, offsets in wordhash.text_slices(batch.column(1), _SLICE_BYTES):
        langs = batch.column(0).slice(at, to - at).dictionary_encode()
        names = wordhash.hash_texts(langs.dictionary.to_pylist())
        yield Grams(data, offsets, names[langs.indices.to_numpy()]), langs


def _shard_hits(min_count: int):
    """Filter bits of the runs of each slice, as (part, shard, bits), each named up to ``min_count`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, _ in _slices(batch):
                hashes = grams.hashes()[0]
                if not len(hashes):
                    continue
                bits = np.sort((hashes >> np.uint64(64 - FILTER_BITS)).astype(np.uint32))
                if len(bits) > min_count:  # sorted, so a bit's first mentions differ from what stands ``min_count`` places before
                    bits = bits[np.concatenate([np.ones(min_count, bool), bits[min_count:] != bits[:-min_count]])]
                cuts = np.searchsorted(bits, np.arange(PARTS + 1) << _PART_BITS)
                shard = int(hashes.min() % np.uint64(SHARDS))
                inner = bits & np.uint32((1 << _PART_BITS) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(PARTS), pa.int32()), pa.array(np.full(PARTS, shard), pa.int32()),
                    pa.array([_packed(inner[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    names=["part", "shard", "bits"])
    return run


def _frequent_bits(support: int, min_count: int):
    """From rows sorted by (part, shard), the bits with ``support`` in some shard and ``min_count`` in all, as (part, filter)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, key = 1 << _PART_BITS, None
        found, counts, total = np.zeros(size, bool), np.zeros(size, np.int32), np.zeros(size, np.int32)

        def part_row(part: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([np.packbits(found & (total >= min_count)).tobytes()], pa.binary())], names=["part", "filter"])
        for batch in batches:
            for part, shard, blob in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key and key != (part, shard):
                    found |= counts >= support
                    total += counts
                    np.minimum(total, min_count, out=total)
                    counts[:] = 0
                    if key[0] != part:
                        yield part_row(key[0])
                        found[:], total[:] = False, 0
                key = part, shard
                bits, times = np.unique(_unpacked(blob), return_counts=True)
                counts[bits] = np.minimum(counts[bits] + times, min_count)
        if key:
            found |= counts >= support
            total += counts
            yield part_row(key[0])
    return run


def _candidate_counts(bits: Broadcast):
    """(lang, phrase, f) of each slice's candidates; the empty phrase counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for grams, langs in _slices(batch):
                hashes, begin, end = grams.hashes()
                place = hashes >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero((wanted[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1)
                _, first, times = np.unique(hashes[hit], return_index=True, return_counts=True)
                hit = hit[first]
                owner = np.concatenate([grams.owner[i] for i, _ in grams.runs])[hit]
                sizes = end[hit] - begin[hit]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                text = grams.text[np.arange(offsets[-1]) + np.repeat(begin[hit] - offsets[:-1], sizes)]
                phrases = pa.StringArray.from_buffers(len(hit), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))
                number = langs.indices.to_numpy()
                words = np.bincount(number[grams.owner], minlength=len(langs.dictionary))
                names = ["lang", "phrase", "f"]
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(number[owner])), phrases, pa.array(times.astype(np.int64))], names=names)
                yield pa.RecordBatch.from_arrays([langs.dictionary, pa.array([""] * len(words)), pa.array(words.astype(np.int64))], names=names)
    return run


def count_phrases(docs: DataFrame, min_count: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Every run of one to three words with at least ``min_count`` occurrences: (lang, phrase, f).

    The empty phrase holds the number of words of the language.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    parts = (rows.mapInArrow(_shard_hits(min_count), "part int, shard int, bits binary")
             .repartition(PARTS, "part").sortWithinPartitions("part", "shard")
             .mapInArrow(_frequent_bits((min_count - 1) // SHARDS + 1, min_count), "part int, filter binary"))
    bits = bytearray(1 << (FILTER_BITS - 3))
    for r in parts.toLocalIterator():  # PARTS rows of fixed size
        size = len(r["filter"])
        bits[r["part"] * size:(r["part"] + 1) * size] = r["filter"]
    counts = rows.mapInArrow(_candidate_counts(spark.sparkContext.broadcast(bytes(bits))), "lang string, phrase string, f long")
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter((F.col("f") >= min_count) | (F.col("phrase") == ""))


def mine_collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how much their parts belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; phrases stay inside a piece.  With a, l and r the occurrences of a
    phrase, its first part and its rest, the score is ``1000000 a a / (l r)``,
    rounded down, at the cut where it is lowest.  A phrase that occurs half of
    the time inside one longer frequent phrase is left out.

    Returns (lang, rank, phrase, a, l, r, n, score) with n words in the language.

    * A null language counts as ``und``; null, empty and white-space texts have no words.
    * Repeated rows count each time.  Equal scores are ordered by a, then by the phrase's bytes.
    * Other columns of ``docs`` are ignored, whatever their names.
    """
    found = saved(count_phrases(docs, min_count, lang_col, text_col), "phrase-counts")
    grams = found.filter("phrase <> ''").withColumn("words", F.split("phrase", " "))
    phrases = grams.filter(F.size("words") > 1)

    # Longer phrases, listed under each shorter phrase that they hold.
    inner = phrases.filter(F.size("words") == WIDEST).select(
        "lang", F.col("f").alias("longer"), F.explode(F.array(*[
            F.concat_ws(" ", F.slice("words", i, WIDEST - 1)) for i in (1, 2)])).alias("phrase"))
    held = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(held, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * f")

    cuts = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("head"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))).alias("rest"))
    part = found.filter("phrase <> ''")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = found.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

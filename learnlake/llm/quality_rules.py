"""Documents kept or rejected by quality rules and an isolation forest over their statistics.

Fixed rules reject very short and very repetitive texts.  The rest is judged by
how easily random splits of all rule statistics set a document apart from the
good ones: odd documents end up alone after few splits.  All documents labelled
good count in every tree, and how odd is too odd is read off all labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.tables import saved
from learnlake.llm.text_stats import COUNTS, RATES, STATS_SCHEMA, count_batches

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Splits reach beyond the good documents by at least this much, also where a statistic is the same in all of them.
LEAST_MARGIN = 0.02
# Rows are counted once for so many levels of the trees.
LEVELS_AT_ONCE = 4


@dataclass
class IsolationForest:
    """Random trees in shared arrays; nodes 0 to ``trees`` - 1 are the roots.

    A row goes from a node to ``child``, or to the node after it if its value
    is not below ``split``.  A leaf is its own child and splits at infinity.
    """

    trees: int
    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray     # path length that ends at a node
    levels: int = 0
    normal: float = 1.0   # mean path length of the rows that the trees hold

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The leaf of every row, one tree after the other."""
        values, at = x.ravel(), np.arange(len(x)) * x.shape[1]
        for t in range(self.trees):
            node = np.full(len(x), t)
            for _ in range(self.levels):
                node = self.child[node] + (values[at + self.feature[node]] >= self.split[node])
            yield node

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1 in steps of 0.00001; the shorter a row's mean path, the higher."""
        total = np.zeros(len(x))
        for node in self.leaves(x):
            total += self.depth[node]
        return np.round(2.0 ** (-total / self.trees / self.normal), 5)


def _mean_path(n: int) -> float:
    """Mean depth of a search in a random binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def _rates(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(f).to_numpy() for f in RATES])


def _rows_in_leaves(rows: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many of ``rows`` end at each node of the forest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(forest.child), np.int64)
        for batch in batches:
            held += np.bincount(np.concatenate(list(forest.leaves(_rates(batch)))), minlength=len(held))
        node = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(held[node])], names=["node", "n"])

    found = rows.select(*RATES).mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(forest.child), np.int64)
    held[found["node"]] = found["n"]
    return held


def grow_forest(rows: DataFrame, trees: int = 200, parts: int = 256, levels: int = 16, seed: int = 7) -> IsolationForest | None:
    """Isolation trees that each hold all of ``rows``, or None without rows.

    A node is split while it holds more than one of ``parts`` equal parts of
    the rows (with fewer rows: more than one row), so that trees keep their
    size however many rows there are.  The trees grow by a few levels at a
    time; then all rows are counted, and splits of nodes with too few are undone.

    Splits are drawn from the range of the rows and as much again on either
    side, not from the rows at a node: what lies where there are no rows is
    then set apart early, in whichever column.
    """
    n, *ends = rows.agg(F.count("*"), *[F.min(c) for c in RATES], *[F.max(c) for c in RATES]).first()
    if not n:
        return None
    least, most = np.array(ends).reshape(2, -1)
    margin, parts = np.maximum(most - least, LEAST_MARGIN), min(parts, n)
    low, high = np.tile(least - margin, (trees, 1)), np.tile(most + margin, (trees, 1))
    rng, last = np.random.default_rng(seed), np.arange(trees)
    forest = IsolationForest(trees, np.zeros(trees, int), np.full(trees, np.inf), last.copy(), np.zeros(trees), normal=max(_mean_path(parts), 1.0))
    while len(last) and forest.levels < levels:
        grown = []
        for _ in range(min(LEVELS_AT_ONCE, levels - forest.levels)):
            grown.append(last)
            each, column = np.arange(len(last)), rng.integers(len(RATES), size=len(last))
            cut = rng.uniform(low[each, column], high[each, column])
            made = len(forest.child) + np.arange(2 * len(last))
            forest.feature[last], forest.split[last], forest.child[last] = column, cut, made[::2]
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            high[2 * each, column] = low[2 * each + 1, column] = cut
            forest.levels += 1
            forest.feature = np.append(forest.feature, np.zeros(len(made), int))
            forest.split = np.append(forest.split, np.full(len(made), np.inf))
            forest.child = np.append(forest.child, made)
            forest.depth = np.append(forest.depth, np.full(len(made), float(forest.levels)))
            last = made
        held = _rows_in_leaves(rows, forest)
        for nodes in reversed(grown):
            held[nodes] = held[forest.child[nodes]] + held[forest.child[nodes] + 1]
        # Undo splits of nodes with too few rows, and leave out what was grown below them.
        full = held * parts > n
        for nodes in grown[1:]:
            few = nodes[~full[nodes]]
            forest.split[few], forest.child[few] = np.inf, few
        used = np.arange(len(held)) < trees
        inner = np.flatnonzero(np.isfinite(forest.split))
        used[forest.child[inner]] = used[forest.child[inner] + 1] = True
        low, high, last = low[full[last]], high[full[last]], last[full[last]]
        held, place = held[last], np.cumsum(used) - 1
        forest.feature, forest.split, forest.depth = forest.feature[used], forest.split[used], forest.depth[used]
        forest.child, last = place[forest.child[used]], place[last]
    # Leaves that are still full count as deep as their rows would lie.
    forest.depth[last] += [_mean_path(round(k * parts / n)) for k in held]
    return forest


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, max_good_lost: float = 0.002) -> float:
    """The score above which documents go: the one that tells labels apart best while few good ones are lost.

    ``good`` and ``bad`` are the numbers of documents with each of the rising
    ``scores``.  Without bad or good documents, or if no score does better than
    keeping all, everything is kept.
    """
    if not good.sum() or not bad.sum():
        return np.inf
    lost, caught = 1 - np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    gain = np.where(lost <= max_good_lost, caught - lost, -1.0)
    best = int(gain.argmax())
    return float(scores[best:best + 2].mean()) if gain[best] > 0 else np.inf


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Rule statistics and a verdict for every document.

    ``labels`` holds (doc_id, quality) with 1 for good documents.  Returns
    (id_col, the columns ``keep`` of ``docs``, COUNTS, RATES, base_failed,
    oddness, kept), one row per row of ``docs``.

    * ``base_failed``: under 50 words, or over half of the words in repeated runs of three.
    * ``kept``: false if ``base_failed``, else whether the forest's score is below the calibrated one.
    * Null texts count as empty and fail; null ids and repeated rows are judged like all others.
    * The forest and its threshold come from all labelled documents that pass the fixed rules; the
      trees hold the good ones.  Without labels of both kinds, the fixed rules alone decide.
    """
    names = [id_col, *keep]
    rows = docs.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(names)], F.col(text_col).alias("text"))
    kinds = ", ".join(f"_c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(names))
    stats = saved(rows.mapInArrow(count_batches, f"{kinds}, {STATS_SCHEMA}").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "rule-statistics")

    marks = labels.filter("quality is not null").groupBy(F.col("doc_id").alias("_c0")).agg(F.min("quality").alias("quality"))
    known = saved(stats.filter("not base_failed").join(marks, "_c0").select((F.col("quality") == 1).alias("good"), *RATES),
                  "labelled-statistics")
    forest = grow_forest(known.filter("good")) or grow_forest(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = forest.scores(_rates(batch)) if forest else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd)], names=[*batch.schema.names, "oddness"])

    found = (known.mapInArrow(score, f"good boolean, {', '.join(f'{c} double' for c in RATES)}, oddness double").groupBy("oddness")
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("oddness"))
    cut = calibrate(*[found[c].to_numpy() for c in ("oddness", "good", "bad")])

    judged = stats.mapInArrow(score, f"{kinds}, {STATS_SCHEMA}, base_failed boolean, oddness double").withColumn(
        "kept", ~F.col("base_failed") & (F.col("oddness") < cut))
    return judged.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(names)], *COUNTS, *RATES, "base_failed", "oddness", "kept")

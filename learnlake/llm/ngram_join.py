"""Documents that share most of their word n-grams, joined through prefix trees.

A document's set holds its distinct shingles (runs of five lower-cased words).
Two documents are linked when ``|A and B| >= threshold * |A or B|``.  All sets
are kept in one global order, that of the shingles' hashes, so the sets of a
group of documents form a trie in which near copies share long branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm import wordhash
from learnlake.llm.components import connected_components
from learnlake.llm.tables import saved, with_ids

# 48 keys of 4 minima each: two sets with a similarity of 0.75 share none of
# them with a probability of about 1e-8, and less the more alike they are.
BANDS, BAND_ROWS = 48, 4
# A trie is built for documents with at most about this many shingles in all.
TRIE_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(75).integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# A node's shingles are told apart by their weighted sum.
_NODE_WEIGHTS = np.random.default_rng(64).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SET_SCHEMA = "id long, n_shingles long, set_a long, set_b long, bands array<long>"


class ShingleTrie:
    """A prefix tree over sorted shingle sets, kept in arrays by level.

    A node stands for ``STEP`` shingles in a row.  Sets that begin alike share
    their first nodes.
    """

    STEP = len(_NODE_WEIGHTS)

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.levels: list[tuple[np.ndarray, ...]] = []  # shingles, parent, smallest and largest set below
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []  # sets that end on a level, and their nodes
        steps = np.arange(self.STEP)
        flat = np.concatenate([*sets, np.zeros(self.STEP, np.uint64)])
        starts = np.cumsum(self.sizes) - self.sizes
        node, inside, depth = np.zeros(len(sets), np.int64), np.flatnonzero(self.sizes), 0
        while len(inside):
            rows = flat[(starts[inside] + depth)[:, None] + steps]
            rows[depth + steps >= self.sizes[inside][:, None]] = 0
            keys = wordhash.mix((rows * _NODE_WEIGHTS).sum(axis=1, dtype=np.uint64) + node[inside].astype(np.uint64))
            _, first, number = np.unique(keys, return_index=True, return_inverse=True)
            small, large = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
            np.minimum.at(small, number, self.sizes[inside])
            np.maximum.at(large, number, self.sizes[inside])
            self.levels.append((rows[first], node[inside][first], small, large))
            node[inside] = number
            depth += self.STEP
            over = self.sizes[inside] <= depth
            self.ends.append((inside[over], number[over]))
            inside = inside[~over]

    def matches(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Numbers of the sets linked with ``query``.

        The walk goes down level by level.  A node's overlap is counted once
        for all sets below it, and a subtree is left as soon as the shingles
        that remain, of the query or of its longest set, cannot reach the
        threshold any more.
        """
        num, den = threshold.numerator, threshold.denominator
        size, depth, found = len(query), 0, []
        alive, overlap = np.ones(1, bool), np.zeros(1, np.int64)
        for (shingles, parent, small, large), (ends, nodes) in zip(self.levels, self.ends, strict=True):
            depth += self.STEP
            here = np.flatnonzero(alive[parent] & (den * large >= num * size) & (num * small <= den * size))
            if not len(here):
                break
            part = shingles[here]
            at = np.searchsorted(query, part)
            hits = overlap[parent[here]] + ((query[np.minimum(at, size - 1)] == part) & (part > 0)).sum(axis=1)
            # Shingles are sorted, so only those of the query after the node's last one can still match.
            left = np.minimum(size - at.max(axis=1), np.maximum(large[here] - depth, 0))
            least = np.maximum(small[here], -(-num * size // den))
            keep = (hits + left) * (num + den) >= num * (least + size)
            alive, overlap = np.zeros(len(parent), bool), np.zeros(len(parent), np.int64)
            alive[here], overlap[here] = keep, hits
            both = overlap[nodes]
            found.append(ends[alive[nodes] & (den * both >= num * (self.sizes[ends] + size - both))])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, set fingerprint and band keys of each text."""
    for batch in batches:
        ids = batch.column(0)
        for at, to, data, offsets in wordhash.text_slices(batch.column(1)):
            values, ends = wordhash.shingle_sets(wordhash.find_words(data, offsets))
            sizes = np.diff(ends)
            full, bands = sizes > 0, np.zeros((to - at, BANDS), np.uint64)
            starts = ends[:-1][full]
            if len(starts):
                short = (values >> np.uint64(32)).astype(np.uint32)
                for b in range(BANDS):
                    key = np.full(len(starts), b + 1, np.uint64)
                    for m in _MULTIPLIERS[b * BAND_ROWS:(b + 1) * BAND_ROWS]:
                        key = wordhash.mix(key + np.minimum.reduceat(short * m, starts))
                    bands[full, b] = key
            total = np.concatenate([[0], np.cumsum(values, dtype=np.uint64)]).astype(np.uint64)
            other = np.concatenate([[0], np.cumsum(wordhash.mix(values), dtype=np.uint64)]).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                ids.slice(at, to - at).cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)),
                pa.array((other[ends[1:]] - other[ends[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, (to - at + 1) * BANDS, BANDS), pa.int32()),
                                         pa.array(bands.ravel().view(np.int64))),
            ], names=["id", "n_shingles", "set_a", "set_b", "bands"])


def _linked(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Edges that connect each set of linked documents in one group.

    Documents marked as probes look for links among the others and among
    themselves; without probes, every document does.  The largest component is looked up
    last and mostly not at all, so a thousand near copies cost about one walk
    of the trie, and every other document one more.
    """
    group = group.sort_by([("probe", "descending"), ("id", "ascending")])
    ids, probes = group.column("id").to_numpy(), group.column("probe").to_numpy(zero_copy_only=False)
    sets = []
    for _, _, data, offsets in wordhash.text_slices(group.column("text")):
        values, ends = wordhash.shingle_sets(wordhash.find_words(data, offsets))
        sets += [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    trie, label, edges = ShingleTrie(sets), np.arange(len(sets)), []
    asking = np.array([len(x) > 0 for x in sets]) & (probes | (not probes.any()))
    i = int(asking.argmax()) if asking.any() else None
    while i is not None:
        asking[i] = False
        for j in trie.matches(sets[i], threshold):
            if label[j] != label[i]:
                edges.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
        # Next comes a document of the smallest component.  What is left of the last one has met all others.
        names, first, sizes = np.unique(label[asking], return_index=True, return_counts=True)
        done = len(names) < 2 and not probes.any() or not len(names)
        i = None if done else int(np.flatnonzero(asking)[first[sizes.argmin()]])
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: str = "0.75", trie_shingles: int = TRIE_SHINGLES) -> DataFrame:
    """Each document's shingle count and the smallest id it reaches over links.

    Returns (id_col, n_shingles, component_id), one row per row of ``docs``.

    * Null, empty and white-space texts have no shingles and no links; texts
      of one to four words have their whole word sequence as one shingle.
    * Repeated rows with one id count as one document: what any of its texts
      links with, it links with.
    * A null id keeps its row, with a null component, and links nothing.
    * Other columns of ``docs`` are ignored, whatever their names.

    Equal sets are first reduced to one representative, so copies cost one row
    each.  Representatives that share a band key meet in the group of the
    smallest of them, and each group is joined through a trie.  A group with
    more than ``trie_shingles`` shingles is dealt over several tries; documents
    that stay apart from its smallest one are then looked up in all of them.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = saved(docs.mapInArrow(_signatures, _SET_SCHEMA), "shingle-sets")
    named = sets.filter("id is not null and n_shingles > 0")
    heads = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))

    keys = heads.select("rep", "n_shingles", F.explode("bands").alias("key"))
    centers = keys.groupBy("key").agg(F.min("rep").alias("center"), F.count("*").alias("n")).filter("n > 1")
    members = saved(keys.join(centers, "key").groupBy("center", "rep").agg(F.max("n_shingles").alias("n_shingles")),
                    "trie-members")
    parts = members.groupBy("center").agg(F.ceil(F.sum("n_shingles") / trie_shingles).cast("int").alias("parts"))
    dealt = members.join(parts, "center").select(
        "center", "rep", "parts",
        F.explode(F.when((F.col("rep") == F.col("center")), F.sequence(F.lit(0), F.col("parts") - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("rep"), "parts").cast("int")))).alias("part"),
        F.lit(False).alias("probe"))
    exact = Fraction(threshold)
    edges = saved(_join_groups(docs, dealt, exact), "ngram-links")

    # Documents of divided groups that are still apart from the center meet the other tries too.
    split = members.join(parts.filter("parts > 1"), "center")
    if split.take(1):
        label = connected_components(edges)
        own = split.join(label.withColumnRenamed("node", "rep").withColumnRenamed("component", "own"), "rep", "left")
        both = own.join(label.withColumnRenamed("node", "center").withColumnRenamed("component", "hub"), "center", "left")
        apart = both.filter("coalesce(own, rep) <> coalesce(hub, center)").select(
            "center", "rep", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.lit(True).alias("probe"))
        rest = dealt.join(apart.select("center", "part").distinct(), ["center", "part"], "left_semi").join(
            apart.select("center", "rep").distinct(), ["center", "rep"], "left_anti")
        again = rest.unionByName(apart)
        edges = edges.union(saved(_join_groups(docs, again, exact), "ngram-links"))

    # Each text's representative; an id with several texts ties their representatives together.
    owner = named.select("id", "set_a", "set_b", "n_shingles").join(
        heads.drop("bands"), ["set_a", "set_b", "n_shingles"]).select("id", "rep").distinct()
    label = connected_components(edges.union(owner.filter("id <> rep").select("id", "rep")))
    return sets.join(label.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _join_groups(docs: DataFrame, dealt: DataFrame, threshold: Fraction) -> DataFrame:
    """Join the documents of each (center, part) through a trie; returns edges (a, b)."""
    met = with_ids(docs, dealt.select("rep"))
    rows = met.join(dealt.withColumnRenamed("rep", "id"), "id").select("center", "part", "id", "probe", "text")
    return rows.groupBy("center", "part").applyInArrow(lambda group: _linked(group, threshold), "a long, b long")

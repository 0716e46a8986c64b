"""Token sequences of one length, packed from whole documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm import piece_codec, wordhash

_PACKED = "input_ids array<int>, doc_ids array<long>, parts array<int>, cu_seqlens array<int>, position_ids array<int>"
# Documents are packed together once this many tokens have come in, which bounds a task's memory.
WINDOW_TOKENS = 1_000_000


class OpenRows:
    """Rows by the room left in them, with a segment tree to find the tightest that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)   # rows below each node
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the least room of at least ``size``, if there is one."""
        node = size + self.leaves
        while not self.tree[node]:   # up to the first subtree on the right that has rows
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.tree[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """The row of each item when the longest go first, each into the fullest row that has room."""
    where, rows, n = np.zeros(len(sizes), np.int64), OpenRows(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        row, room = rows.take(size) or (n, length)
        n += row == n
        where[i] = row
        if room > size:
            rows.add(row, room - size)
    return where, n


def _packer(length: int, pad_id: int, window_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of (id, token ids) to batches of packed rows."""
    def rows(ids: pa.Array, lists: pa.ListArray) -> pa.RecordBatch:
        sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        pieces = -(-sizes // length)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        part = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(length, sizes[doc] - part * length)
        start = (np.cumsum(sizes) - sizes)[doc] + part * length
        row, n = best_fit(size, length)
        order = np.argsort(row, kind="stable")
        row, size, start = row[order], size[order], start[order]
        first = np.searchsorted(row, np.arange(n + 1))
        run = np.cumsum(size) - size
        place = row * length + run - run[first[row]]     # of each segment in the matrix
        matrix, positions = np.full(n * length, pad_id, np.int32), np.zeros(n * length, np.int32)
        inner = np.arange(int(size.sum())) - np.repeat(run, size)
        target = np.repeat(place, size) + inner
        matrix[target], positions[target] = flat[np.repeat(start, size) + inner], inner
        used = np.add.reduceat(size, first[:-1]) if n else size
        for r in np.flatnonzero(used < length):
            positions[r * length + used[r]:(r + 1) * length] = np.arange(length - used[r])
        ends = np.insert(place + size - row * length, first[:-1], 0)
        lists_of = lambda values, offsets: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        whole = np.arange(0, (n + 1) * length, length)
        return pa.RecordBatch.from_arrays([
            lists_of(pa.array(matrix), whole), lists_of(ids.take(pa.array(doc[order])), first),
            lists_of(pa.array(part[order].astype(np.int32)), first),
            lists_of(pa.array(ends.astype(np.int32)), first + np.arange(n + 1)), lists_of(pa.array(positions), whole),
        ], names=["input_ids", "doc_ids", "parts", "cu_seqlens", "position_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch.column(1).flatten())
            if n >= window_tokens:
                table = pa.Table.from_batches(held).combine_chunks()
                yield rows(*(c.chunk(0) for c in table.columns))
                held, n = [], 0
        if n:
            table = pa.Table.from_batches(held).combine_chunks()
            yield rows(*(c.chunk(0) for c in table.columns))

    return run


def pack(tokens: DataFrame, length: int = 2048, pad_id: int = 0, id_col: str = "doc_id", ids_col: str = "token_ids",
         window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Rows of exactly ``length`` token ids that hold whole documents where possible.

    Returns (input_ids, doc_ids, parts, cu_seqlens, position_ids).  Segment i
    of a row is ``input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]`` and belongs to
    ``doc_ids[i]``; positions start at 0 in each segment.  A document longer
    than a row is split into full rows and a rest, numbered in ``parts``, so
    its segments in that order are the document.  Room after the last segment
    holds ``pad_id`` at positions from 0.

    Documents with null or empty ids give no segment; a null id stays null.
    Equal rows are packed as often as they occur.  Other columns are ignored.
    """
    return tokens.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).cast("array<int>").alias("ids")).mapInArrow(
        _packer(length, pad_id, window_tokens), _PACKED)


def pack_texts(docs: DataFrame, vocabulary: piece_codec.PieceVocabulary, length: int = 2048, pad_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text", window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """The same rows as ``pack`` makes of encoded texts, without moving the token ids between two steps.

    Null and empty texts give no segment.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in wordhash.text_slices(batch.column(1), piece_codec.SLICE_BYTES):
                ids = piece_codec.id_lists(*piece_codec.encode_texts(vocabulary, data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), ids], names=["id", "ids"])

    packed = _packer(length, pad_id, window_tokens)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: packed(encoded(batches)), _PACKED)

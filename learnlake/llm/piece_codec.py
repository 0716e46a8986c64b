"""SentencePiece tokens of text columns: unigram encoding and its inverse.

A text becomes the sequence of vocabulary pieces with the highest sum of log
scores.  Pieces lie in a double-array trie over bytes; white space is marked by
a space byte inside the trie, so the marker character itself needs no special
case.  Characters outside the vocabulary become byte pieces, hence decoding
gives back exactly the text that was encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm import wordhash

MARKER = "▁"
SPACE, LINE_FEED = 0x20, 0x0A
SLICE_BYTES = 1 << 18  # of text encoded at a time
_BYTES = -2  # stands for a character written as byte pieces


@dataclass
class PieceVocabulary:
    """A piece vocabulary in arrays that tasks can carry."""

    base: np.ndarray        # double-array trie: child of node n by byte b is base[n] + b ...
    check: np.ndarray       # ... if check[child] == n
    value: np.ndarray       # piece id that ends at a node, or -1
    scores: np.ndarray      # log score by id
    byte_ids: np.ndarray    # id of the piece of each byte
    text: np.ndarray        # bytes of all pieces
    text_offsets: np.ndarray
    longest: int
    cut_lines: bool         # no piece holds a line feed
    eos_id: int
    key: str                # tells vocabularies apart


def build_trie(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie of byte strings with their ids."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for key, number in keys.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][b]
        ids[node] = number
    size = 4 * len(children) + 1024
    base, check, value = [0] * size, [-1] * size, [-1] * size
    used = bytearray(size)
    used[0], hole, tail, todo = 1, 1, 1, [(0, 0)]
    while todo:
        node, slot = todo.pop()
        value[slot] = ids[node]
        want = sorted(children[node])
        if not want:
            continue
        # Only children fill the first hole; families are put near the end, where room is found at once.
        while used[hole]:
            hole += 1
        at = hole - want[0] if len(want) == 1 and hole > want[0] else max(1, tail - want[0])
        while any(used[at + b] for b in want):
            at += 1
        if len(want) > 1:
            tail = max(tail, at + want[0])
        if at + 1024 > len(used):
            used += bytes(size)
            for array, fill in ((base, 0), (check, -1), (value, -1)):
                array += [fill] * size
        base[slot] = at
        for b in want:
            used[at + b], check[at + b] = 1, slot
            todo.append((children[node][b], at + b))
    end = used.rindex(1) + 257  # any byte may be added to any base
    return tuple(np.array(array[:end], np.int32) for array in (base, check, value))


def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece model file with byte pieces.

    Models trained as unigram models hold log probabilities.  Others hold
    merge ranks 0, -1, -2, ...; a rank is turned into the log of its share
    under Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    if (scores == np.round(scores)).all():
        rank = 1.0 - scores
        scores = -np.log(rank) - np.log(np.log(n) + np.euler_gamma)
    keys, byte_ids, texts = {}, np.full(256, -1, np.int32), []
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(MARKER, " ").encode())
            keys[texts[-1]] = i
    if (byte_ids < 0).any():
        raise ValueError(f"{path} lacks byte pieces, so some texts could not be decoded")
    if any(b" " in key.lstrip(b" ") for key in keys):
        raise ValueError(f"{path} has pieces that cross white space")
    return PieceVocabulary(*build_trie(keys), scores=scores, byte_ids=byte_ids, text=np.frombuffer(b"".join(texts), np.uint8),
                           text_offsets=np.concatenate([[0], np.cumsum([len(t) for t in texts])]),
                           longest=max(map(len, keys)), cut_lines=not any(b"\n" in k for k in keys), eos_id=model.eos_id(),
                           key=hashlib.sha256(model.serialized_model_proto()).hexdigest())


def _gather(offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of the spans ``which``, one span after another, and the spans' new offsets."""
    sizes = offsets[which + 1] - offsets[which]
    to = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(to[-1]) + np.repeat(offsets[which] - to[:-1], sizes), to


def _best_pieces(v: PieceVocabulary, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over many segments at once; returns (ids, offsets by segment)."""
    sizes = np.diff(offsets)
    segment = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    # Every piece that matches anywhere, found by walking the trie from all positions together.
    found, at, node = [], np.arange(len(flat), dtype=np.int32), np.zeros(len(flat), np.int32)
    codes = np.append(flat, np.zeros(v.longest, np.uint8))
    left = np.repeat(offsets[1:], sizes).astype(np.int32) - at
    for k in range(v.longest):
        child = v.base[node] + codes[at + k]
        good = (v.check[child] == node) & (left > k)
        at, node, left = at[good], child[good], left[good]
        if not len(at):
            break
        ids = v.value[node]
        hit = ids >= 0
        found.append((at[hit], np.full(int(hit.sum()), k + 1, np.int32), ids[hit]))
    # Characters that aren't pieces themselves can be written as bytes.
    width = np.zeros(len(flat), np.int32)
    first = np.flatnonzero((flat & 0xC0) != 0x80)
    width[first] = np.diff(np.append(first, len(flat)))
    for start, length, _ in found[:4]:
        width[start[length == width[start]]] = 0
    first = np.flatnonzero(width).astype(np.int32)
    found.append((first, width[first], np.full(len(first), _BYTES, np.int32)))
    start, length, ids = (np.concatenate(x) for x in zip(*found, strict=True))

    # A segment has one boundary more than bytes.  Pieces are applied by start and length, so
    # that each step changes a boundary at most once in any segment.
    step = ((start - offsets[segment[start]]) * (v.longest + 5) + length) * 2 + (ids == _BYTES)
    if step.max(initial=0) < 2**16:
        step = step.astype(np.uint16)  # sorted in linear time
    order = np.argsort(step, kind="stable")
    step, start, length, ids = step[order], start[order], length[order], ids[order]
    source = start + segment[start]
    score = np.where(ids == _BYTES, v.scores.min() - 10.0, v.scores[ids])
    cuts = np.concatenate([[0], np.flatnonzero(step[1:] != step[:-1]) + 1, [len(step)]])
    total = len(flat) + len(sizes)
    best, count = np.full(total, -np.inf), np.zeros(total, np.int64)
    back, piece = np.zeros(total, np.int64), np.zeros(total, np.int32)
    best[offsets[:-1] + np.arange(len(sizes))] = 0
    target, worth = source + length, np.where(ids == _BYTES, length, 1)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        s, t = source[a:b], target[a:b]
        reach = best[s] + score[a:b]
        win = reach > best[t]
        t, s = t[win], s[win]
        best[t], back[t], piece[t], count[t] = reach[win], s, ids[a:b][win], count[s] + worth[a:b][win]

    # Back from each segment's end, all segments together.
    here = offsets[1:] + np.arange(len(sizes))
    ends = np.cumsum(count[here])
    out, begin, put = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32), offsets[:-1] + np.arange(len(sizes)), ends.copy()
    live = np.flatnonzero(here > begin)
    while len(live):
        h = here[live]
        p = piece[h]
        plain = p != _BYTES
        put[live[plain]] -= 1
        out[put[live[plain]]] = p[plain]
        for i, to in zip(live[~plain], h[~plain], strict=True):
            codes = v.byte_ids[flat[back[to] - i:to - i]]
            put[i] -= len(codes)
            out[put[i]:put[i] + len(codes)] = codes
        here[live] = back[h]
        live = live[here[live] > begin[live]]
    return out, np.concatenate([[0], ends])


def _solve(v: PieceVocabulary, flat: np.ndarray, offsets: np.ndarray, portion: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """``_best_pieces`` over portions of about ``portion`` bytes, since it takes some hundred bytes for each byte."""
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, offsets[-1], portion)), len(offsets) - 1))
    parts = [_best_pieces(v, flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    sizes = np.concatenate([np.diff(ends) for _, ends in parts])
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


class SolvedSegments:
    """Segments that a Python worker has met and their ids, so that common words are solved once."""

    LIMIT = 500_000  # segments remembered, about 25 MB; beyond it the memory starts anew
    _by_vocabulary: ClassVar[dict[str, SolvedSegments]] = {}

    @classmethod
    def of(cls, vocabulary: PieceVocabulary) -> SolvedSegments:
        """The memory for one vocabulary, which lasts over the tasks of a worker."""
        return cls._by_vocabulary.setdefault(vocabulary.key, cls())

    def __init__(self) -> None:
        self.hashes, self.ids, self.offsets = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, v: PieceVocabulary, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of each segment ``data[bounds[i]:bounds[i+1]]`` in ``ids`` and ``offsets``."""
        hashes, sample, number = np.unique(wordhash.hash_spans(data, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        if len(self.hashes) > self.LIMIT:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != hashes[~new]
        if new.any():
            places, offsets = _gather(bounds, sample[new])
            ids, ends = _solve(v, data[places], offsets)
            # Kept in the order of the hashes.
            both = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(both, kind="stable")
            places, self.offsets = _gather(np.concatenate([self.offsets, self.offsets[-1] + ends[1:]]), order)
            self.hashes, self.ids = both[order], np.concatenate([self.ids, ids])[places]
            at = np.searchsorted(self.hashes, hashes)
        return at[number]


def encode_texts(v: PieceVocabulary, data: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of consecutive texts; returns (ids, offsets by text).

    Texts are cut before white space, and around line feeds if no piece holds
    one.  No piece crosses such a cut, so each distinct segment is solved once.
    """
    filled = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][filled], SPACE)
    text_offsets = text_offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(text_offsets), np.int64)
    cut = data == SPACE
    cut[1:] &= data[:-1] != SPACE
    if v.cut_lines:
        line = data == LINE_FEED
        cut |= line
        cut[1:] |= line[:-1]
    cut[text_offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data))
    solved = SolvedSegments.of(v)
    number = solved.look_up(v, data, bounds)
    places, to = _gather(solved.offsets, number)
    return solved.ids[places], to[np.searchsorted(starts, text_offsets)]


def decode_ids(v: PieceVocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Texts of consecutive id sequences, without the white space put before each text."""
    places, to = _gather(v.text_offsets, ids)
    data = v.text[places].tobytes()
    ends = to[offsets]
    return [data[a + (data[a:a + 1] == b" "):b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _map_text(fn: Callable[[pa.Array], Iterator[tuple[int, int, list[pa.Array]]]], names: list[str]):
    """Turn a function of the last column into one of record batches that keeps the other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, made in fn(batch.column(batch.num_columns - 1)):
                kept = [c.slice(at, to - at) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*batch.schema.names[:-1], *names])
    return run


def encode(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids_col`` (array<int>) in place of one of that name, if any.

    Null and empty texts have no ids.  All other columns and all rows stay.
    """
    def run(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for at, to, data, offsets in wordhash.text_slices(texts, SLICE_BYTES):
            yield at, to, [id_lists(*encode_texts(vocabulary, data, offsets))]

    return _with_column(docs, text_col, ids_col, "array<int>", run)


def decode(docs: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text_col`` decoded from ``ids_col``; null and empty lists give an empty text."""
    def run(lists: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for at in range(0, len(lists), 200):
            part = lists.slice(at, 200)
            sizes = part.value_lengths().fill_null(0).to_numpy()
            ids = part.flatten().to_numpy(zero_copy_only=False)
            yield at, at + len(part), [pa.array(decode_ids(vocabulary, ids, np.concatenate([[0], np.cumsum(sizes)])), pa.string())]

    return _with_column(docs, ids_col, text_col, "string", run)


def _with_column(docs: DataFrame, source: str, name: str, kind: str, fn) -> DataFrame:
    columns = [c for c in docs.columns if c != name]
    rows = docs.select(*[F.col(c) for c in columns], F.col(source).alias("_source"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns) + f", `{name}` {kind}"
    return rows.mapInArrow(_map_text(fn, [name]), schema)


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

"""Words and word shingles of whole Arrow text columns, hashed with NumPy.

A batch of texts is one byte buffer, so words are found and hashed for all
texts at once instead of one Python string at a time.  Words are runs of
bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds the
# memory of a task by the slice and its longest text.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20260101).integers(1, 2**64, 256, dtype=np.uint64)
_EMPTY = np.zeros(0, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def lower_table() -> np.ndarray:
    """Byte by byte, ASCII capitals turned into small letters."""
    return _LOWER.copy()


def sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring cuts."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[cuts[1:]] - total[cuts[:-1]]


def hash_texts(texts: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``Words.hashes`` gives."""
    parts = [t.encode() for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    return hash_spans(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a slice of texts; text i has words ``offsets[i]:offsets[i+1]``."""

    data: np.ndarray       # bytes of all texts
    text_offsets: np.ndarray
    starts: np.ndarray     # first byte of each word
    ends: np.ndarray       # byte after each word
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_spans(_LOWER[self.data] if lower else self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``."""
    size = 1 << max(len(data), 1 << 16).bit_length()
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after last, bytes, byte offsets) of slices of a text column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, n)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Locate the words of consecutive texts; no word spans two texts."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = text_offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets))


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words of one text; returns (hashes, offsets by text)."""
    n = len(hashes) - width + 1
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.zeros(0, np.uint64), out
    h = hashes[:n].copy()
    for k in range(1, width):
        h = h * _STEP + hashes[k:n + k]
    whole = np.ones(n, bool)
    for k in range(1, width):  # runs that would reach into the next text
        at = offsets[1:-1] - k
        whole[at[(at >= 0) & (at < n)]] = False
    return mix(h[whole]), out


def shingle_sets(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingles of lower-cased words; returns (hashes, offsets by text).

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    hashes = words.hashes(lower=True)
    shingles, at = windows(hashes, words.offsets, width)
    counts, sets = words.counts, []
    for i, n in enumerate(counts):
        if n >= width:
            own = np.sort(shingles[at[i]:at[i + 1]])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif n:
            own = hashes[words.offsets[i]:words.offsets[i + 1]]
            h = np.full(1, n, np.uint64)
            for x in own:
                h = h * _STEP + x
            sets.append(mix(h))
        else:
            sets.append(_EMPTY)
    return np.concatenate(sets) if sets else _EMPTY, np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


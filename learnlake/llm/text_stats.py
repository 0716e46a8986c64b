"""Rule statistics of whole texts, computed a slice of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from learnlake.llm import wordhash

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["word_length", "symbol_rate", "dup_line_share", "repeat_share", "capital_share", "digit_share", "mark_share",
         "distinct_share", "line_words"]

_IS = {name: np.isin(np.arange(256), list(members)) for name, members in {
    "symbol": SYMBOLS, "capital": bytes(range(65, 91)), "digit": b"0123456789", "mark": b"!?", "letter": bytes([*range(65, 91), *range(97, 123)]),
}.items()}


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of COUNTS and RATES for consecutive texts.

    n_words: words; word_chars: their code points; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words inside a run of three that the text has twice or more.
    """
    words, texts = wordhash.find_words(data, offsets), len(offsets) - 1
    inside = ~wordhash.is_space(data)
    c = {"n_words": words.counts, "word_chars": wordhash.sums(inside & ((data & 0xC0) != 0x80), offsets),
         "n_symbols": wordhash.sums(_IS["symbol"][data], offsets)}

    # Lines end at line feeds and at the texts' ends.
    feeds = np.flatnonzero(data == 0x0A)
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    starts = np.sort(np.concatenate([feeds + 1, offsets[:-1]]), kind="stable")
    owner = np.repeat(np.arange(texts), wordhash.sums(data == 0x0A, offsets) + 1)
    filled = np.concatenate([[0], np.cumsum(inside)])
    real = filled[ends] > filled[starts]
    owner = owner[real]
    keys = wordhash.mix(wordhash.hash_spans(data, starts[real], ends[real]) + owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    n_lines = np.bincount(owner, minlength=texts)
    c["n_dup_lines"] = n_lines - np.bincount(owner[first], minlength=texts)

    hashes, owners = words.hashes(), words.owners()
    runs, at = wordhash.windows(hashes, words.offsets, 3)
    of = np.repeat(np.arange(texts), np.diff(at))
    _, number, times = np.unique(wordhash.mix(runs + of.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[number] > 1)
    begin = words.offsets[:-1][of[again]] + again - at[:-1][of[again]]
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[begin + k] = True
    c["n_repeat_words"] = wordhash.sums(repeated, words.offsets)
    _, first = np.unique(wordhash.mix(hashes + owners.astype(np.uint64)), return_index=True)

    size = np.maximum(c["word_chars"], 1)
    n = np.maximum(c["n_words"], 1)
    letters = np.maximum(wordhash.sums(_IS["letter"][data], offsets), 1)
    c |= {"word_length": c["word_chars"] / n, "symbol_rate": c["n_symbols"] / n, "dup_line_share": c["n_dup_lines"] / np.maximum(n_lines, 1),
          "repeat_share": c["n_repeat_words"] / n, "capital_share": wordhash.sums(_IS["capital"][data], offsets) / letters,
          "digit_share": wordhash.sums(_IS["digit"][data], offsets) / size, "mark_share": wordhash.sums(_IS["mark"][data], offsets) / size,
          # Common words recur in long texts, so distinct words are set against the root of the length.
          "distinct_share": np.bincount(owners[first], minlength=texts) / n ** 0.8,
          "line_words": np.log1p(n / np.maximum(n_lines, 1))}
    return c


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, of each batch by COUNTS and RATES."""
    for batch in batches:
        for at, to, data, offsets in wordhash.text_slices(batch.column(batch.num_columns - 1)):
            c = text_counts(data, offsets)
            made = [pa.array(c[k].astype(np.int64)) for k in COUNTS] + [pa.array(c[k].astype(np.float64)) for k in RATES]
            yield pa.RecordBatch.from_arrays([*[x.slice(at, to - at) for x in batch.columns[:-1]], *made],
                                             names=[*batch.schema.names[:-1], *COUNTS, *RATES])


STATS_SCHEMA = ", ".join([f"{k} long" for k in COUNTS] + [f"{k} double" for k in RATES])

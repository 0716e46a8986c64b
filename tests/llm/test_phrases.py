"""Phrase mining against a direct count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from learnlake.llm.phrases import mine_collocations

WORDS = ["ka", "Lo", "mi", "É", "日本", "ten", "sol", "var", "x\x1cy", "ne"]


def direct(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i:i + k])) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    out = []
    for lang in words:
        frequent = {p: n for (of, p), n in counts.items() if of == lang and len(p) > 1 and n >= min_count}
        inside = {q for p, n in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if q in frequent and 2 * n >= frequent[q]}
        rows_ = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows_)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top"), [(10, 2000), (3, 7), (40, 2000)])
def test_phrases_equal_a_direct_count(spark, min_count, top):
    rng = random.Random(11)
    rows = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(WORDS[:2 + i % 9]) + rng.choice([" ", " ", " ", "  \t", ". ", "\n", ","]) for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " .,\n "), ("de", "one"), ("en", "a b " * 30_000)] + [rows[3]] * 40
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, f int").repartition(3)
    got = sorted(tuple(r) for r in mine_collocations(docs, min_count, top).collect())
    assert got == direct(rows, min_count, top)
    assert got


def test_no_documents_have_no_phrases(spark):
    found = mine_collocations(spark.createDataFrame([], "lang string, text string"))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert found.count() == 0

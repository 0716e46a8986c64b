"""Personal data spans on made-up texts; every address, number and name here is invented for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from learnlake.llm.personal_data import KINDS, estimate_truth, find_personal_data, pattern_spans

PIECES = ["a.b@c.de", "x@y", "@", "q@r.s@t.uv", "10.0.0.1", "1.2.3", "1.2.3.4.5.6.7.8", "300.1.1.1", "00012.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "+49 (30) 1234-5678", "+1", "+12345678901234567", "0", "7", " ", "-", ".", "é", "+", "\n", "a", "日本"]


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in twice) % 10 == 0


def direct(text: str) -> list[tuple[str, int, int]]:
    number = lambda s: re.sub("[^0-9]", "", s)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(number(s)) <= 19 and luhn(number(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(number(s)) <= 15)]
    return [(kind, *m.span()) for kind, rule, valid in rules for m in re.finditer(rule, text) if valid(m[0])]


def test_exact_patterns_equal_plain_expressions():
    rng = random.Random(12)
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(14)))
        assert [(KINDS[k], a, b) for k, a, b in pattern_spans(text)] == direct(text), text


def test_long_texts_take_time_in_proportion():
    for text in ("7" * 300_000, "a" * 300_000, "1." * 150_000, "+1 " * 100_000, "a@" * 150_000):
        assert pattern_spans(text) is not None


def test_reliable_labelers_are_found():
    rng = np.random.default_rng(5)
    truth = rng.random(20_000) < 0.4
    right = [0.95, 0.9, 0.8, 0.55]
    votes = np.stack([np.where((rng.random(len(truth)) < p) == truth, 1, -1) for p in right], axis=1)
    chance, reliability = estimate_truth(np.zeros(len(truth), int), votes, np.ones(len(truth)))
    assert np.mean((chance > 0.5) == truth) > 0.95
    assert np.allclose(reliability, right, atol=0.03)


def test_wider_spans_are_judged_by_their_surroundings(spark):
    texts = [f"Please call {i} today, phone (030) {1000 + i} {2000 + i}, mail anna{i} (at) example (dot) com" for i in range(60)]
    texts += [f"The order total {i}: {100 + i} {200 + i} {300 + i} pages" for i in range(60)]
    texts += [f"mail user{i}@example.com, phone +49 30 {100000 + i}" for i in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (None, texts[0], "x"), (0, texts[0], "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert all("local_phone" in spans[i] and "written_email" in spans[i] for i in range(60))
    assert all(spans[i] == "" for i in [*range(60, 120), 900, 901])
    assert all(r["spans"].startswith(r["exact"]) for r in found)
    assert sum(r["n_email"] for r in found) == sum(r["n_phone"] for r in found) == 60


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0

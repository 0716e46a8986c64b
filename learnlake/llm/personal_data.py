"""Personal data in texts: fixed patterns, and further spans chosen by weak supervision.

E-mail and IP addresses, card and phone numbers follow exact patterns.  Wider
patterns propose further spans: written-out addresses, phone numbers without a
country code, bank accounts and names.  Labelers of three sorts vote on every
span: pattern, word list and context.  Expectation-maximisation estimates from
all votes how reliable each labeler is, and a classifier trained on the outcome
decides which proposed spans are personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.tables import saved

KINDS = ["email", "ip", "card", "phone", "written_email", "local_phone", "account", "name"]
LABELERS = ["pattern", "listed", "cue", "counter_cue", "edges"]
_LENGTHS = 4  # classes of span length

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Each number is taken whole, so a long run of digits is read once.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"[(\[{] ?at ?[)\]}]", re.IGNORECASE)
_WRITTEN_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?$")
_WRITTEN_DOMAIN = re.compile(r" ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[{] ?dot ?[)\]}]|\.) ?[A-Za-z0-9-]{1,63})+", re.IGNORECASE)
_GROUPED = re.compile(r"[(0-9][0-9]{1,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){2,4}")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NAME = re.compile(r"(?:Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? ([A-Z]\w{1,30}(?:[ -][A-Z]\w{1,30}){0,2})")

# Endings of mail domains, and countries whose accounts begin with their code.
_ENDINGS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "it", "nl", "eu", "ch", "at", "us"}
_COUNTRIES = {"AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE"}
_CUES = re.compile(r"mail|contact|write|phone|tel\b|tel[.:]|call|fax|mobile|card|iban|account|konto|kontakt|anruf|correo|llam|appel|"
                   r"name|signed|regards|dear|\bip\b|address|adress", re.IGNORECASE)
_COUNTER_CUES = re.compile(r"version|order|invoice|isbn|serial|total|price|page|chapter|figure|section|[$€£%#=]", re.IGNORECASE)

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest name before it that no earlier address holds."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        done = max(done, at + 1)  # no name reaches over an "@"
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers by their exact patterns, by kind, then start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def proposed_spans(text: str, taken: list[Span]) -> list[Span]:
    """Spans of the wider patterns that overlap none of ``taken`` and no earlier proposal."""
    found = []
    for at in _AT.finditer(text):
        name, domain = _WRITTEN_NAME.search(text[max(0, at.start() - 65):at.start()]), _WRITTEN_DOMAIN.match(text, at.end())
        if name and domain:
            found.append((4, at.start() - len(name[0]), domain.end()))
    found += [(5, *m.span()) for m in _GROUPED.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 13]
    found += [(6, *m.span()) for m in _ACCOUNT.finditer(text)]
    found += [(7, *m.span(1)) for m in _NAME.finditer(text)]
    free, used = [], sorted((a, b) for _, a, b in taken)
    starts = np.array([a for a, _ in used] or [0])
    for kind, a, b in found:
        i = int(np.searchsorted(starts, b)) if used else 0  # spans that begin before b; only near ones can reach a
        if not any(x < b and a < y for x, y in used[max(0, i - 4):i]) and not any(x < b and a < y for _, x, y in free[-4:]):
            free.append((kind, a, b))
    return free


def _votes(text: str, kind: int, start: int, end: int) -> list[int]:
    """The vote of each of LABELERS: 1 for personal data, -1 against, 0 for no opinion."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 12]
    digits = "".join(filter(str.isdigit, span)) if kind not in (0, 4, 7) else ""
    last = re.split(r"[^A-Za-z0-9]+", span)[-1].lower()
    if kind in (0, 4):
        pattern, listed = last.isalpha() and len(last) > 1, last in _ENDINGS
    elif kind == 1:
        pattern, listed = not re.search(r"(?:^|\.)0[0-9]", span), int(digits[:1]) > 0
    elif kind == 2:
        pattern, listed = len(digits) in (15, 16), digits[0] in "3456"
    elif kind in (3, 5):
        pattern, listed = len(digits) >= 10, digits[0] == "0" or kind == 3
    elif kind == 6:
        turned = "".join(str(int(c, 36)) for c in (span[4:] + span[:4]).replace(" ", ""))
        pattern, listed = int(turned) % 97 == 1, span[:2] in _COUNTRIES
    else:
        pattern, listed = " " in span or "-" in span, True
    glued = before[-1:].isalnum() or after[:1].isalnum()
    return [1 if pattern else -1, 1 if listed else -1, int(bool(_CUES.search(before))),
            -int(bool(_COUNTER_CUES.search(before[-20:] + " " + after))), -1 if glued else 1]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, four counts, exact spans as text, all spans with a number for kind, votes and length) of (id, text)."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("profile", pa.int32())])
    for batch in batches:
        counts, names, spans = [], [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            exact = pattern_spans(text)
            counts.append([sum(k == kind for k, _, _ in exact) for kind in range(4)])
            names.append(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in exact))
            own = []
            for k, a, b in exact + proposed_spans(text, exact):
                profile = k * _LENGTHS + min((b - a) // 10, _LENGTHS - 1)
                for v in _votes(text, k, a, b):
                    profile = profile * 3 + v + 1
                own.append({"kind": k, "start": a, "end": b, "profile": profile})
            spans.append(own)
        columns = np.array(counts, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.T), pa.array(names, pa.string()), pa.array(spans, pa.list_(span))],
                                         names=["id", "n_email", "n_ip", "n_card", "n_phone", "exact", "spans"])


def _unpack(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, length class and votes of each profile number."""
    votes = np.stack([profiles // 3 ** i % 3 - 1 for i in reversed(range(len(LABELERS)))], axis=1)
    return profiles // 3 ** len(LABELERS) // _LENGTHS, profiles // 3 ** len(LABELERS) % _LENGTHS, votes


def estimate_truth(kinds: np.ndarray, votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance that spans with these votes are personal data, and each labeler's reliability.

    Expectation-maximisation: each labeler gives each vote with one probability
    for personal data and one for other text, and each kind has its own share
    of personal data.  It starts from the mean vote.  Reliability is the chance
    that a vote is right when it is given.
    """
    chance = np.clip(0.5 + 0.4 * votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((2, len(votes)))
        right = []
        for side, belief in enumerate((1 - chance, chance)):
            weight = belief * times
            for i in range(votes.shape[1]):
                share = (np.array([weight[votes[:, i] == v].sum() for v in (-1, 0, 1)]) + 1) / (weight.sum() + 3)
                logs[side] += np.log(share[votes[:, i] + 1])
                right.append((share[2 * side] * weight.sum(), (share[0] + share[2]) * weight.sum()))
            of_kind = np.bincount(kinds, weight, len(KINDS)) + 1
            logs[side] += np.log(of_kind / (np.bincount(kinds, times, len(KINDS)) + 2))[kinds]
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    n = votes.shape[1]
    return chance, np.array([(right[i][0] + right[n + i][0]) / max(right[i][1] + right[n + i][1], 1e-9) for i in range(n)])


def accepted_profiles(found: DataFrame) -> list[int]:
    """Profiles of proposed spans that the classifier takes for personal data.

    There are at most a few thousand profiles whatever the size of the corpus;
    their counts over all documents are what the estimate and the classifier see.
    """
    spark = found.sparkSession
    seen = found.select(F.explode("spans").alias("s")).groupBy("s.profile").agg(F.count("*").alias("times")).orderBy("profile").toPandas()
    if not len(seen):
        return []
    profiles, times = seen["profile"].to_numpy(), seen["times"].to_numpy(float)
    kinds, lengths, votes = _unpack(profiles)
    chance, _ = estimate_truth(kinds, votes, times)
    features = np.concatenate([np.eye(len(KINDS))[kinds], np.eye(_LENGTHS)[lengths], votes], axis=1)
    rows = [(int(p), x.tolist(), float(y), float(n * (c if y else 1 - c)))
            for p, x, c, n in zip(profiles, features, chance, times, strict=True) for y in (0, 1)]
    table = spark.createDataFrame(rows, "profile int, x array<double>, label double, weight double").select(
        "profile", array_to_vector("x").alias("features"), "label", "weight").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(table)
    scored = model.transform(table.filter("label = 1")).filter(vector_to_array("probability")[1] >= 0.5)
    return sorted(r["profile"] for r in scored.select("profile").collect())


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns (id_col, n_email, n_ip, n_card, n_phone, exact, spans), one row per
    row of ``docs``.  ``exact`` lists what the fixed patterns find, and the
    counts are theirs; ``spans`` adds what the classifier accepts.  Both are
    ``kind:start:end`` by kind, then start, joined by commas, in code points.

    * Null and empty texts have no spans; null ids and repeated rows are treated like all others.
    * Other columns of ``docs`` are ignored, whatever their names.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _find, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, exact string, "
               "spans array<struct<kind int, start long, end long, profile int>>"), "personal-data")
    good = F.array(*map(F.lit, accepted_profiles(found))).cast("array<int>")
    added = F.array_sort(F.filter("spans", lambda s: (s["kind"] >= 4) & F.array_contains(good, s["profile"])))
    named = F.transform(added, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]))
    return found.select(F.col("id").alias(id_col), "n_email", "n_ip", "n_card", "n_phone", "exact",
                        F.array_join(F.concat(F.filter(F.array("exact"), lambda e: e != ""), named), ",").alias("spans"))

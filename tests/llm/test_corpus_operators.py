"""Corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import (decontamination, license_scan, line_dedup, ngram_join, packing, page_text, piece_codec, quality_rules,
                           token_files, toxicity)
from learnlake.llm.tables import with_ids

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "ten", "sol", "var", "pim") for b in ("da", "ne", "sto", "ri", "gul", "fe", "bo", "lan")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.08 else "") for _ in range(n))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    rows = [(i, prose(i, 20 + 15 * (i % 12))) for i in range(60)]
    for i in range(60, 130):  # copies with some words changed
        words = rows[i % 9][1].split(" ")
        for _ in range(i % 5):
            words[random.Random(i).randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    return [*rows, (200, None), (201, ""), (202, " \n\t"), (203, "one two"), (204, "One  TWO"), (205, "é ß 日本 x"), (5, rows[5][1]),
            (206, rows[7][1]), (206, rows[8][1]), (None, rows[7][1]), (207, "w " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in corpus], "doc_id long, text string, id string, component string")


def expected_components(corpus) -> dict[int, int]:
    parent = {i: i for i, _ in corpus if i is not None}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    rows = [(i, shingles(t)) for i, t in corpus if i is not None]
    for k, (i, a) in enumerate(rows):
        for j, b in rows[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: top(i) for i in parent}


@pytest.mark.parametrize("size", [2_000_000, 900])
def test_ngram_components_equal_all_pairs(docs, corpus, size):
    want = expected_components(corpus)
    got = ngram_join.ngram_components(docs, trie_shingles=size).collect()
    assert len(got) == len(corpus)
    assert {(r.doc_id, r.component_id) for r in got} == {(i, want.get(i)) for i, _ in corpus}
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((i, len(shingles(t))) for i, t in corpus)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.ngram_components(none).count() == 0
    assert line_dedup.remove_repeated_chunks(none).count() == 0
    assert decontamination.leaked_items(docs, items).count() == 0
    assert packing.pack(spark.createDataFrame([], "doc_id long, token_ids array<int>")).count() == 0


def test_leaks_equal_exact_containment(spark, docs, corpus):
    items = [(1, " ".join(corpus[40][1].split(" ")[3:25])), (2, prose(999, 40)), (3, None), (4, "a b"), (5, corpus[11][1])]
    texts = {}
    for i, t in corpus:
        texts.setdefault(i, set()).update(shingles(t) if len((t or "").split()) >= 5 else ())
    want = {(i, k) for i, s in texts.items() if i is not None for k, t in items
            if t and len(t.split()) >= 5 and len(s & shingles(t)) >= 0.75 * len(shingles(t))}
    got = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 1


def test_licenses(spark):
    rows = [(1, prose(1, 300) + "\n# Licensed under the Apache License, Version 2.0\n" + prose(2, 300)), (2, prose(3, 50)), (3, None),
            (4, "Released under the MIT License."), (5, "Licensed under CC BY-NC 4.0."), (None, "Released under the MIT License.")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notice_templates(spark))
    assert {(r.doc_id, r.license_id) for r in found.collect()} == {(1, "Apache-2.0"), (4, "MIT"), (5, "CC-BY-NC-4.0")}


def test_licenses_are_told_apart_and_found_when_damaged(spark):
    notices = license_scan.notice_templates(spark).collect()
    rows, want = [], set()
    for i, n in enumerate(notices):
        words = re.sub("[^a-z0-9]+", " ", n.text.lower()).split()
        for k, damaged in enumerate((False, True)):
            if damaged and len(words) < 30:
                continue
            own = list(words)
            if damaged:  # one word less ends at most five shingles
                own[1] = "changed"
            rows.append((2 * i + k, f"{prose(i, 80)} zz {' '.join(own)} zz {prose(i + 1, 80)}"))
            want.add((2 * i + k, n.license_id))
    # Two places: the longer notice of one licence resembles that of the other.
    rows.append((1000, notices[[n.license_id for n in notices].index("GPL-2.0")].text + prose(5, 300)
                 + "\nThis work is licensed under the GNU General Public License, version 3."))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notice_templates(spark))
    assert {(r.doc_id, r.license_id) for r in found.collect()} == want | {(1000, "GPL-2.0"), (1000, "GPL-3.0")}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.scan_licenses(empty, license_scan.notice_templates(spark)).count() == 0


def test_repeated_passages_go_once(spark):
    lines = [f"{prose(i, 9)}".replace("\n", "") for i in range(60)]
    passage = "\n".join(lines[:12])
    rows = [(1, lines[20] + "\n" + passage + "\n" + lines[21]), (2, lines[30] + "\n" + passage + "\n" + lines[31]), (3, "a\nb"),
            (4, None), (5, ""), (6, "\n".join(lines[40:50]) + "\n")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, hash int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert all(got[i].text == t for i, t in rows if i != 2) and got[2].hash == 7
    left = got[2].text.split("\n")
    assert lines[30] in left and lines[31] in left and len(left) < 9 and got[2].n_chunks_removed > 0


def test_short_repeated_passages_go_whole(spark):
    lines = [" ".join(prose(i, 40).split()[:n]) for i, n in enumerate([13, 20, 9, 14, 3] + [12] * 60)]
    passages = [lines[:5], lines[5:10], [" ".join(prose(90, 60).split()[:51])]]
    rows, want = [], []
    for k, p in enumerate(passages):
        own = [lines[10 + 12 * k + 3 * j:13 + 12 * k + 3 * j] for j in range(4)]
        rows += [(2 * k, "\n".join(own[0] + p + own[1])), (2 * k + 1, "\n".join(own[2] + p + own[3]))]
        want += [rows[-2][1], "\n".join(own[2] + own[3])]
    rows.append((9, "\n".join([lines[60]] * 40)))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in range(6)] == want and [got[i].n_chunks_removed for i in range(6)] == [0, 1] * 3
    assert set(got[9].text.split("\n")) == {lines[60]} and 5 <= len(got[9].text.split("\n")) < 10


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder TOKENIZER_DIR")
    return piece_codec.load_vocabulary(piece_codec.default_model())


def test_pieces_round_trip_and_pack(docs, corpus, vocabulary):
    tokens = piece_codec.encode(docs.select("doc_id", "text"), vocabulary).cache()
    for r in piece_codec.decode(tokens, vocabulary).collect():
        assert r.decoded == (r.text or "")
    unique = [i for i, n in Counter(i for i, _ in corpus).items() if n == 1]
    whole = {r.doc_id: r.token_ids for r in tokens.collect()}
    for packed in (packing.pack(tokens, length=64, window_tokens=5_000), packing.pack_texts(docs, vocabulary, length=64, window_tokens=5_000)):
        parts = {}
        for r in packed.collect():
            assert len(r.input_ids) == len(r.position_ids) == 64
            for i, part, a, b in zip(r.doc_ids, r.parts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
                parts.setdefault(i, []).append((part, tuple(r.input_ids[a:b])))
                assert r.position_ids[a:b] == list(range(b - a))
        assert all([x for _, p in sorted(parts.get(i, [])) for x in p] == whole[i] for i in unique)


def test_flat_files_are_counted_across_blocks(spark, tmp_path):
    sizes = [3, 0, 250, 1, 17, 0, 90]
    ids = np.concatenate([np.append(np.full(n, 9), 2) for n in sizes] + [np.full(5, 9)]).astype(np.uint16)
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    blocks = token_files.read_blocks(spark, str(tmp_path), block_tokens=40)
    got = sorted((r.document, r.n_tokens) for r in token_files.document_lengths(blocks, separator=2).collect())
    assert got == list(enumerate([*sizes, 5]))


def test_quality_keeps_good_documents(spark):
    rows = [(i, prose(i, 120)) for i in range(80)] + [(i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(80, 95)]
    rows += [(100, None), (101, "short text"), (102, "same old words " * 60)]
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 95)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert {i for i, r in got.items() if r.kept} == set(range(80))
    assert {i for i, r in got.items() if r.base_failed} == {100, 101, 102}
    assert got[102].n_repeat_words == got[102].n_words == 180 and got[100].n_words == 0


def test_quality_rejects_what_labels_call_bad(spark):
    # Tables of digits and texts in capitals, made up for this test; half of each kind has no label.
    bad = [" ".join(str(hash((i, k)) % 10**5) if k % 4 else w for k, w in enumerate(prose(i, 120).split())) for i in range(300, 320)]
    bad += [prose(i, 120).upper() for i in range(320, 340)]
    rows = [(i, prose(i, 120)) for i in range(300)] + list(enumerate(bad, 300))
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 340, 2)], "doc_id long, quality int")
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert not any(r.base_failed for r in got) and not kept & set(range(300, 340)) and len(kept) >= 297


def test_quality_learns_from_every_label(spark):
    # Texts of drawn words, made up for this test; the only bad document is all capitals.
    words = F.array(*[F.lit(w) for w in WORDS])
    drawn = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.get(words, F.pmod(F.xxhash64("doc_id", k), F.lit(64)).cast("int")))
    text = F.array_join(drawn, " ")
    bad = F.col("doc_id") == 6
    docs = spark.range(30_000).toDF("doc_id").withColumn("text", F.when(bad, F.upper(text)).otherwise(text))
    got = quality_rules.judge_quality(docs, docs.select("doc_id", (~bad).cast("int").alias("quality")))
    gone = {r.doc_id for r in got.filter("not kept").collect()}
    assert 6 in gone and len(gone) <= 1 + 0.002 * 30_000


def test_quality_model_depends_on_shares_not_on_numbers(spark):
    rows = [(i, prose(i, 120) if i % 10 else prose(i, 120).upper()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(300)], "doc_id long, quality int")
    once = spark.createDataFrame(rows, "doc_id long, text string")
    a, b = ({(r.doc_id, r.oddness, r.kept) for r in quality_rules.judge_quality(d, labels).collect()} for d in (once, once.union(once).union(once)))
    assert a == b and len(a) == 300


def test_toxicity_on_documents_it_has_not_seen(spark):
    # "grobnik" and "zlotz" are insults made up for this test.
    rows = [(i, prose(i, 80) + (" you grobnik" + prose(i + 1000, 20) + " zlotz" if i % 4 == 0 else "")) for i in range(600)] + [(9999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 601 and len(unseen) > 60 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) >= 0.95 * len(unseen)


def test_page_text(spark):
    template = '<div id="box"><p>Follow our site</p></div>'
    rows = [(i, "http://h.example/%d" % i, f"<body>{template}<p>Story {i} &amp; more<br>text<p>End {i}</body>") for i in range(8)]
    rows += [(20, "http://x.example/a", '<nav>Menu</nav><article class="post"><header><h1>Ti<b>tle</b></h1></header><p>One\n two<script>"</p>"</script>'
              '<div class="comments">Me too</div><p>Three &lt;4</article><footer>Bye</footer>'), (21, None, None), (22, "", "plain"), (23, "x", "<b>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 & more text\nEnd 3" and got[20] == "Title\nOne two\nThree <4"
    assert (got[21], got[22], got[23]) == ("", "plain", "deep")


@pytest.mark.parametrize("page", [
    '<article class="post tag-search"><p>Story</article>', '<div class="content has-sidebar"><nav>Menu</nav><article><p>Story</article></div>',
    "<body><form><input><article><p>Story</article></form>", '<main><div class="nav-open"><article><p>Story</article></div></main>',
    '<x-page class="has-sidebar"><article><p>Story</article></x-page>',
    '<article><p>Story<div class="comments"><article class="comment">Me too</article></div></article>',
    '<article><p>Story<form>Join us</form></article><div class="related">More</div>', "<aside><article>Offer</article></aside><p>Story"])
def test_names_do_not_drop_articles(page):
    assert page_text.read_page(page)[0] == "Story"


@pytest.mark.parametrize(("page", "text"), [
    ("One <svg/>two", "One two"), ("One <svg><title>Logo</title><g><text>Logo</text></g></svg>two", "One two"),
    ("\u0130\u0130 <script>x</script>One", "\u0130\u0130 One"), ('<p aria-hidden="false">One<p data-hidden="1">two<p title="hidden">three', "One\ntwo\nthree"),
    ('One <span class="search-term">two</span>', "One two"), ('<section class="related-work">One</section><div class="related-posts">More</div>', "One"),
    ("One <math><mi>x</mi></math> <object>two</object>", "One x two"), ("One <noscript>two", "One two"), ("One <noscript>On?</noscript>two", "One two"),
    ('One<p hidden>two<p aria-hidden="true">three', "One"), ("<ScRiPt>x</sCrIpT >One", "One")])
def test_article_loses_nothing_but_what_is_beside_it(page, text):
    assert page_text.read_page(f"<nav>Menu</nav><article>{page}</article><p>Bye")[0] == text


def test_recurring_elements_go_however_large_the_site_is(spark):
    box = "<div><p>Follow our site</p></div>"
    rows = [(i, f"//big.example/{i}", f"<body>{box if i < 5 else ''}<p>Story {i}</p><div>Last</div></body>" if i < 6 else f"<p>Text {i}") for i in range(200)]
    rows += [(500, "//copies.example", f"<body>{box}<p>Copied</p></body>")] * 20  # equal pages are no template of each other
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = page_text.extract_main_text(pages.withColumns({"text": F.lit("x"), "host": F.lit(1), "mark": F.lit(2)})).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 220 and texts[3] == "Story 3" and texts[5] == "Story 5" and texts[100] == "Text 100"
    assert texts[500] == "Follow our site\nCopied"
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_article_keeps_sections_whose_ids_repeat_headings():
    page = '<article><h2 id="social-history">Social history</h2><section id="related-work"><p>Earlier work</section></article>'
    assert page_text.read_page(page)[0] == "Social history\nEarlier work"


def test_id_filter_keeps_every_wanted_row(spark):
    docs = spark.range(-50_000, 50_000).selectExpr("id", "'x' as text")
    wanted = spark.range(-50_000, 50_000, 37).selectExpr("id as rep")
    near = with_ids(docs, wanted)
    assert near.join(wanted, near["id"] == wanted["rep"]).count() == wanted.count() <= near.count() < 1.1 * wanted.count()
    assert with_ids(docs, wanted.limit(0)).count() == 0

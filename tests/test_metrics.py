"""Live metrics in batch form: DuckDB SQL, worked examples and interval laws.

Queue records and plays built here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from learnlake import queries
from learnlake.functions import percent_label
from learnlake.operators.intervals import merge_intervals
from learnlake.plans import metrics
from tests.conftest import assert_matches_sql

CASES = [
    ("registrations_sliding", metrics.REGISTRATIONS_SLIDING_SQL, ()),
    ("registrations_total", metrics.REGISTRATIONS_TOTAL_SQL, ()),
    ("question_history", metrics.QUESTION_HISTORY_SQL, ("updatetime",)),
    ("knowledge_mastery", metrics.KNOWLEDGE_MASTERY_SQL, ("updatetime",)),
    ("knowledge_mastery_transactional", metrics.KNOWLEDGE_MASTERY_SQL, ("updatetime",)),
    ("page_view_totals", metrics.PAGE_VIEW_TOTALS_SQL, ()),
    ("page_funnel", metrics.PAGE_FUNNEL_SQL, ()),
    ("province_totals", metrics.PROVINCE_TOTALS_SQL, ()),
    ("top_provinces", metrics.TOP_PROVINCES_SQL, ()),
    ("page_view_provinces", metrics.PAGE_VIEW_PROVINCES_SQL, ()),
    ("video_watch_time", metrics.VIDEO_WATCH_TIME_SQL, ()),
    ("watched_intervals", metrics.WATCHED_INTERVALS_SQL, ()),
    ("watch_time_by_dimension", metrics.WATCH_TIME_BY_DIMENSION_SQL, ()),
    ("topic_landing", metrics.TOPIC_LANDING_SQL, ()),
    ("stream_error_lines", metrics.STREAM_ERROR_LINES_SQL, ()),
    ("stream_word_count", metrics.STREAM_WORD_COUNT_SQL, ()),
]


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, tables, duck, name, sql, drop):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql, drop=drop)


def _plays(spark, spans):
    return spark.createDataFrame([Row(uid=1, cwareid=1, videoid=1, ps=ps, pe=pe, ts=0, te=ms, wall=ms // 1000)
                                  for ps, pe, ms in spans])


@pytest.mark.parametrize("spans,expected", [
    ([(0, 10, 10_000), (0, 20, 20_000)], (30, 20, 20)),
    ([(0, 60, 30_900), (30, 90, 60_000)], (90, 60, 90)),
])
def test_video_watch_time_examples(spark, spans, expected):
    r = metrics.video_watch_time(_plays(spark, spans)).first()
    assert (r.totaltime, r.effecttime, r.completetime) == expected


def test_watched_intervals_example(spark):
    r = metrics.watched_intervals(_plays(spark, [(0, 10, 0), (10, 20, 0), (21, 30, 0)])).first()
    assert r.play_interval == "0-20,21-30"


def test_merged_intervals_cover_the_same_points(spark):
    rng = random.Random(7)
    rows = []
    for key in range(30):
        for _ in range(rng.randint(1, 8)):
            a = rng.randint(0, 60)
            rows.append((key, a, a + rng.randint(0, 12)))
    df = spark.createDataFrame(rows, "k long, s long, e long")
    merged = merge_intervals(df, ["k"], "s", "e").collect()
    for key in range(30):
        want = {p for k, s, e in rows if k == key for p in range(s, e + 1)}
        spans = sorted((m.start, m.end) for m in merged if m.k == key)
        got = {p for s, e in spans for p in range(s, e + 1)}
        assert got == want
        assert all(b[0] > a[1] + 0 for a, b in zip(spans, spans[1:]))


def test_mastery_example(spark):
    answers = spark.createDataFrame(
        [(1, 1, 1, q, ok, None) for q, ok in ((1, "1"), (1, "0"), (2, "1"), (3, "1"))],
        "userid bigint, courseid bigint, pointid bigint, questionid bigint, istrue string, createtime timestamp_ntz")
    r = metrics.knowledge_mastery(answers).first()
    assert (r.qz_sum, r.qz_count, r.qz_istrue, r.correct_rate) == (4, 3, 3, 0.75)
    assert abs(r.mastery_rate - 0.075) < 1e-12


def test_percent_labels(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(percent_label("n", "d")).collect()] == ["12%", "38%", "0%"]


def test_register_field_count_after_trailing_tabs(spark):
    from learnlake.sources.topics import parse_registrations
    vals = ["1\t1\t2026-03-02 00:00:00\t", "1\t2\t", "error", "1\tx\tt"]
    recs = spark.createDataFrame([("register", 0, i, None, v) for i, v in enumerate(vals)],
                                 "topic string, kafka_partition int, kafka_offset long, ts timestamp_ntz, value string")
    assert sorted(r.platform for r in parse_registrations(recs).collect()) == ["Other", "PC"]

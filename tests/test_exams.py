"""Exam warehouse: DuckDB SQL over the materialised detail, and hand cases.

Answer and dimension rows built here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from learnlake import queries
from learnlake.functions import band_values, ratio_decimal
from learnlake.operators.ranking import top_distinct_values
from learnlake.plans import exams, warehouse
from learnlake.tables import read_table
from tests.conftest import assert_matches_sql

CASES = [
    ("ingest_answer", exams.INGEST_ANSWER_SQL),
    ("ingest_question", exams.INGEST_QUESTION_SQL),
    ("chapter_dim", exams.CHAPTER_DIM_SQL),
    ("course_dim", exams.COURSE_DIM_SQL),
    ("major_dim", exams.MAJOR_DIM_SQL),
    ("paper_dim", exams.PAPER_DIM_SQL),
    ("question_dim", exams.QUESTION_DIM_SQL),
    ("questions_per_point", exams.QUESTIONS_PER_POINT_SQL),
    ("user_defined_mean", exams.USER_DEFINED_MEAN_SQL),
    ("paper_averages", exams.PAPER_AVERAGES_SQL),
    ("paper_score_range", exams.PAPER_SCORE_RANGE_SQL),
    ("paper_top_scorers", exams.PAPER_TOP_SCORERS_SQL),
    ("paper_bottom_scorers", exams.PAPER_BOTTOM_SCORERS_SQL),
    ("paper_score_bands", exams.PAPER_SCORE_BANDS_SQL),
    ("paper_pass_rate", exams.PAPER_PASS_RATE_SQL),
    ("question_error_rate", exams.QUESTION_ERROR_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def test_weighted_reports_equal_materialised_detail(spark, tables):
    t = exams.ingest_exam_feeds(spark.read.parquet(f"{tables}/dim_feed.parquet"),
                                spark.read.parquet(f"{tables}/answer_feed.parquet"))
    day = queries._latest_dt(t["answer"])
    dims = exams.exam_dims(t, day)
    detail = exams.answer_detail(t["answer"], dims, day)
    weighted = exams.weighted_answers(t["answer"], dims, day)
    assert weighted.agg(F.sum("w")).first()[0] == detail.count()


def test_score_bands_edges(spark):
    df = spark.createDataFrame([(s,) for s in (0.0, 20.0, 60.0, 100.0, 101.0)], "s double")
    right = [r[0] for r in df.select(band_values("s", exams.SCORE_EDGES, "right")).collect()]
    left = [r[0] for r in df.select(band_values("s", exams.SCORE_EDGES, "left")).collect()]
    assert right == ["0-20", "0-20", "40-60", "80-100", None]
    assert left == ["0-20", "20-40", "60-80", "80-100", None]


def _weighted(spark, scores):
    return spark.createDataFrame(
        [(1, "v", i, Decimal(str(s)), 1, "20260302", "webA", 1, 10) for i, s in enumerate(scores)],
        "paperviewid bigint, paperviewname string, userid bigint, score decimal(4,1), question_answer bigint, "
        "dt string, dn string, w bigint, spendtime bigint")


def test_pass_rate_example(spark):
    w = _weighted(spark, [59, 60, 61])
    assert exams.paper_pass_rate(w).first().rate == Decimal("0.33")
    assert exams.paper_pass_rate(w, inclusive=True).first().rate == Decimal("0.67")


def test_dense_rank_keeps_ties(spark):
    w = _weighted(spark, [90, 90, 80, 70, 60])
    best = top_distinct_values(w, ["paperviewid"], "score", 3)
    assert sorted(r.rk for r in best.collect()) == [1, 1, 2, 3]


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (5, 1000)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_decimal("n", "d")).collect()]
    assert got == [Decimal("0.13"), Decimal("0.33"), None, Decimal("0.01")]


def test_chapter_fan_out_multiplies_detail(spark):
    # One answer whose chapter has two point-question links gives two detail rows.
    feeds = {
        "answer": '{"userid":1,"paperviewid":1,"chapterid":1,"sitecourseid":1,"questionid":1,"majorid":1,'
                  '"score":"50","question_answer":1,"dt":"20260302","dn":"w"}',
        "chapter": '{"chapterid":1,"chapterlistid":1,"dt":"20260302","dn":"w"}',
        "chapter_list": '{"chapterlistid":1,"dt":"20260302","dn":"w"}',
        "point": '{"pointid":1,"chapterid":1,"dt":"20260302","dn":"w"}',
        "point_question": ['{"pointid":1,"questionid":1,"dt":"20260302","dn":"w"}',
                           '{"pointid":1,"questionid":2,"dt":"20260302","dn":"w"}'],
        "site_course": '{"sitecourseid":1,"courseid":1,"dt":"20260302","dn":"w"}',
        "course": '{"courseid":1,"dt":"20260302","dn":"w"}',
        "course_subject": '{"courseid":1,"dt":"20260302","dn":"w"}',
        "major": '{"majorid":1,"siteid":1,"businessid":1,"dt":"20260302","dn":"w"}',
        "exam_website": '{"siteid":1,"dt":"20260302","dn":"w"}',
        "business": '{"businessid":1,"dt":"20260302","dn":"w"}',
        "paper_view": '{"paperviewid":1,"paperid":1,"paperviewname":"v","dt":"20260302","dn":"w"}',
        "paper": '{"paperid":1,"dt":"20260302","dn":"w"}',
        "question": '{"questionid":1,"questypeid":1,"dt":"20260302","dn":"w"}',
        "question_type": '{"questypeid":1,"dt":"20260302","dn":"w"}',
    }
    dim_rows, answer_rows = [], []
    for feed, lines in feeds.items():
        for line in ([lines] if isinstance(lines, str) else lines):
            (answer_rows if feed == "answer" else dim_rows).append((feed, line))
    dim_feed = spark.createDataFrame(dim_rows, "feed string, line string")
    answer_feed = spark.createDataFrame([(x,) for _, x in answer_rows], "line string")
    t = exams.ingest_exam_feeds(dim_feed, answer_feed)
    dims = exams.exam_dims(t, "20260302")
    assert exams.answer_detail(t["answer"], dims, "20260302").count() == 2
    reports = exams.exam_reports(t["answer"], dims, "20260302")
    assert reports["paper_score_bands"].first().userids == "1,1"
    assert reports["question_error_rate"].first().rightcount == 2
    assert reports["paper_top_scorers"].count() == 2
    assert dims["paper"].first().centerid is None
    assert exams.paper_dim(t, "20260302", how="inner").count() == 0


def test_a_report_reads_replaced_tables_and_leaves_no_cache(spark, tables, tmp_path):
    for name in ("dim_feed", "answer_feed"):
        read_table(spark, tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.catalog.clearCache()
    assert queries.paper_score_range(spark, str(tmp_path)).count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    none = read_table(spark, tables, "dim_feed").limit(0)
    none.write.mode("overwrite").parquet(str(tmp_path / "dim_feed.parquet"))
    assert queries.paper_score_range(spark, str(tmp_path)).count() == 0


def test_reports_of_a_day_without_dimensions_are_empty(spark, tables, tmp_path):
    t = queries._exam_tables(spark, tables)
    counts = warehouse.run_exam_reports(spark, t, "19990101", str(tmp_path)).collect()
    assert len(counts) == 7 and all(r.rows == 0 for r in counts)


def test_one_extreme_time_leaves_the_report_standing(spark):
    rows = [(1, 2**63 - 1, 1), (1, 2**63 - 1, 5), (1, 10, 1), (2, 10, 1), (2, 15, 1), (3, None, 1)]
    answers = spark.createDataFrame(rows, "paperviewid long, spendtime long, w long").selectExpr(
        "*", "'p' as paperviewname", "'20260302' as dt", "'webA' as dn", "cast(64.25 as decimal(4,1)) as score")
    got = {r["paperviewid"]: (r["avgscore"], r["avgspendtime"]) for r in exams.paper_averages(answers).collect()}
    assert got == {1: (Decimal("64.3"), None), 2: (Decimal("64.3"), Decimal("12.5")), 3: (Decimal("64.3"), None)}

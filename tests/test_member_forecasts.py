"""Attribution, activation, cohorts, question difficulty and payment forecasts.

Clicks, answers, registrations and payments built here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake import queries
from learnlake.operators.sequence import latest_before
from learnlake.plans import activation, attribution, forecast, members
from learnlake.plans.calibration import question_calibration
from learnlake.sources.keyed import read_keyed
from tests.conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize(("name", "sql"), [
    ("ad_attribution", attribution.AD_ATTRIBUTION_SQL), ("member_cohort_revenue", members.MEMBER_COHORT_REVENUE_SQL),
    ("learner_activation", activation.LEARNER_ACTIVATION_SQL)])
def test_matches_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def test_latest_mark_equals_a_search(spark):
    rng = random.Random(7)
    marks = [(rng.randrange(4), rng.randrange(3000), rng.randrange(50)) for _ in range(200)]
    events = [(rng.randrange(5), rng.randrange(-500, 3500), i) for i in range(300)]
    got = latest_before(spark.createDataFrame(events, "k long, t long, id long"), spark.createDataFrame(marks, "k long, t long, ad long"),
                        ["k"], "t", "ad", bucket_width=100)
    want = {i: max(((at, ad) for key, at, ad in marks if key == k and at <= t), default=(None, None))[1] for k, t, i in events}
    assert {r["id"]: r["ad"] for r in got.collect()} == want


def test_activation_stream_in_any_order(spark, tables):
    """Records arrive shuffled and some twice; the stream stops once and goes on; one batch is run again."""
    base = tempfile.mkdtemp(prefix="learnlake-activation-")
    records = spark.read.parquet(f"{tables}/topic_records.parquet").where("topic <> 'page_view'")
    parts = records.withColumn("part", F.pmod(F.xxhash64("value", "kafka_offset"), F.lit(4)))
    states, results = os.path.join(base, "states"), os.path.join(base, "results")
    for start in (0, 2):
        step = activation.activation_step(states, results, "checkpoint")
        for n in range(start, start + 2):
            batch = parts.where((F.col("part") == n) | (F.col("kafka_offset") % 10 == n)).drop("part")
            step(batch, n)
            step(batch, n)
    assert rows_of(read_keyed(spark, results)) == rows_of(activation.learner_activation(records))


def direct_difficulty(rows: list[tuple[int, int, int]]) -> dict[int, float]:
    """Newton's method on all abilities and difficulties at once."""
    users, questions = sorted({u for u, _, _ in rows}), sorted({q for _, q, _ in rows})
    u = np.array([users.index(r[0]) for r in rows])
    q = np.array([questions.index(r[1]) for r in rows]) + len(users)
    right, x = np.array([r[2] for r in rows]), np.zeros(len(users) + len(questions))
    for _ in range(50):
        p = 1 / (1 + np.exp(x[q] - x[u]))
        slope, curve = x.copy(), np.eye(len(x))
        np.add.at(slope, u, p - right)
        np.add.at(slope, q, right - p)
        for i, j, s in ((u, u, 1), (q, q, 1), (u, q, -1), (q, u, -1)):
            np.add.at(curve, (i, j), s * p * (1 - p))
        x -= np.linalg.solve(curve, slope)
    return {k: 1 / (1 + np.exp(-x[len(users) + i])) for i, k in enumerate(questions)}


def test_difficulty_equals_a_direct_solution(spark):
    rng = random.Random(21)
    rows = [(rng.randrange(1, 15), rng.randrange(1, 9), int(rng.random() < 0.6)) for _ in range(150)] + [(50, 60, 1)] * 3
    ignored = [(0, 3, 1), (3, 0, 1), (3, 3, 2)]
    schema = "userid long, questionid long, question_answer long"
    got = {r["questionid"]: r for r in question_calibration(spark.createDataFrame(rows + ignored, schema)).collect()}
    want = direct_difficulty(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[k]["difficulty"] - want[k]) < 1e-7 for k in want)
    assert sum(r["answers"] for r in got.values()) == len(rows)
    turned = question_calibration(spark.createDataFrame([(u, q, 1 - y) for u, q, y in rows], schema)).collect()
    assert all(abs(r["difficulty"] - 1 + want[r["questionid"]]) < 1e-7 for r in turned)


@pytest.fixture(scope="module")
def habits(spark):
    """Members who pay often, rarely or never over four weeks."""
    rng, start = random.Random(33), date(2026, 3, 1)
    joined, paid = [], []
    for uid in range(1, 5001):
        habit = rng.choice([0.0, 0.02, 0.35])
        first = rng.randrange(25)
        joined.append((uid, "webA", f"{start + timedelta(first):%Y%m%d}"))
        paid += [(uid, "webA", f"{start + timedelta(d):%Y%m%d}") for d in range(first, 28) if rng.random() < habit]
    joined += [(0, "webA", "20260301"), (9, "webB", "2026030x"), (10, "webB", "20260328")]
    schema = "uid long, dn string, dt string"
    return spark.createDataFrame(joined, schema), spark.createDataFrame(paid, schema)


def test_forecast_beats_the_common_share(habits):
    joined, paid = habits
    rows = forecast.payer_forecast(joined, paid).collect()
    assert len(rows) == joined.where("dt <= '20260325' and uid <> 0").count() - 1
    loss = -np.mean([np.log(r["probability"] if r["paid"] else 1 - r["probability"]) for r in rows])
    share = paid.where("dt > '20260322' and dt <= '20260325'").select("uid").distinct().count() / len(rows)
    plain = -np.mean([np.log(share if r["paid"] else 1 - share) for r in rows])
    assert loss < 0.8 * plain


def test_later_payments_do_not_change_a_forecast(habits):
    joined, paid = habits
    earlier = paid.where("dt <= '20260325'").union(joined.where("uid = 77").selectExpr("uid", "dn", "'20260328'"))
    want = {r["uid"]: r["probability"] for r in forecast.payer_forecast(joined, paid).collect()}
    got = {r["uid"]: r["probability"] for r in forecast.payer_forecast(joined, earlier).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_forecast_without_payments(spark):
    empty = spark.createDataFrame([], "uid long, dn string, dt string")
    assert forecast.payer_forecast(empty, empty).count() == 0

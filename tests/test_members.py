"""Member warehouse: DuckDB SQL, payment history laws and masking.

Member, payment and VIP rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from learnlake import queries
from learnlake.functions import mask_phone
from learnlake.plans import members
from tests.conftest import assert_matches_sql

CASES = [
    ("ingest_member", members.INGEST_MEMBER_SQL),
    ("ingest_registration", members.INGEST_REGISTRATION_SQL),
    ("member_profile", members.MEMBER_PROFILE_SQL),
    ("member_count_reports", members.MEMBER_COUNT_REPORTS_SQL),
    ("top_paying_members", members.TOP_PAYING_MEMBERS_SQL),
    ("member_payment_history", members.MEMBER_PAYMENT_HISTORY_SQL),
    ("member_payment_cogroup", members.MEMBER_PAYMENT_COGROUP_SQL),
    ("distinct_feed_lines", members.DISTINCT_FEED_LINES_SQL),
    ("sum_of_daily_max_payment", members.SUM_OF_DAILY_MAX_PAYMENT_SQL),
    ("payment_totals_for_days", members.PAYMENT_TOTALS_FOR_DAYS_SQL),
    ("registration_source_map", members.REGISTRATION_SOURCE_MAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def test_mask_phone(spark):
    df = spark.createDataFrame([("10000001234",), ("123",), (None,), ("+86 1381234",)], "p string")
    assert [r[0] for r in df.select(mask_phone("p")).collect()] == ["100****1234", "****", None, "+86****1234"]


def _payments(spark, rows):
    return spark.createDataFrame([Row(uid=1, paymoney=Decimal(p), siteid=0, vip_id=1, dt=d, dn="webA")
                                  for p, d in rows],
                                 "uid bigint, paymoney decimal(10,4), siteid bigint, vip_id bigint, dt string, dn string")


def _vips(spark):
    return spark.createDataFrame([Row(vip_id=1, vip_level="gold", dn="webA")],
                                 "vip_id bigint, vip_level string, dn string")


def _versions(df):
    return sorted((r.start_time, r.end_time, r.paymoney) for r in df.collect())


EXPECTED = [
    (dt.date(2026, 1, 1), dt.date(2026, 1, 2), Decimal("10.0000")),
    (dt.date(2026, 1, 2), dt.date(2026, 1, 3), Decimal("15.0000")),
    (dt.date(2026, 1, 3), dt.date(9999, 12, 31), Decimal("17.0000")),
]


def test_payment_history_versions(spark):
    pays = _payments(spark, [("10", "20260101"), ("5", "20260102"), ("2", "20260103")])
    assert _versions(members.payment_history(pays, _vips(spark), "20260103")) == EXPECTED


def test_payment_history_day_by_day_reruns_and_late_days(spark):
    pays = _payments(spark, [("10", "20260101"), ("5", "20260102"), ("2", "20260103")])
    vips = _vips(spark)
    history = members.payment_history(pays, vips, "20260101")
    for day in ("20260103", "20260102", "20260102", "20260103"):  # late day, then reruns
        history = members.update_payment_history(history.cache(),
                                                 pays, vips, day)
    assert _versions(history) == EXPECTED
    open_rows = [r for r in history.collect() if r.end_time == dt.date(9999, 12, 31)]
    assert len(open_rows) == 1


def test_registration_source_names(spark, tables):
    names = {r.regsourcename for r in queries.ingest_registration(spark, tables).collect()}
    assert names <= {"PC", "MOBILE", "APP", "WECHAT", "type illegal"}

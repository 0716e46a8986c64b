"""Rows that earlier loads or large values must not make disappear; the rows are made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from learnlake.plans import loading, members
from learnlake.sources import feeds as fd
from learnlake.sources.files import read_if_present


def test_a_sum_that_does_not_fit_stops_the_job_or_is_kept_in_a_wider_type(spark):
    sums = spark.createDataFrame([(1, Decimal("1200000")), (2, Decimal("5")), (3, None)], "uid long, total decimal(20,4)")
    with pytest.raises(Exception, match="payment sum does not fit"):
        sums.select(members.stored_money(sums.total)).collect()
    wide = sums.select("uid", members.stored_money(sums.total, "decimal(20,4)").alias("paymoney")).orderBy("uid").collect()
    assert [r.paymoney for r in wide] == [Decimal("1200000"), Decimal("5"), None]


def test_rejected_lines_of_two_days_remain(spark, tmp_path):
    specs = [s for s in fd.MEMBER_FEEDS if s.name == "member"]
    for day, bad in (("day1", "broken 1"), ("day2", "broken 2"), ("day2", "broken 2")):
        landing = {"member_feed": spark.createDataFrame([("member", bad)], "feed string, line string")}
        loading.load_feeds(spark, specs, landing, str(tmp_path), source=day)
    left = spark.read.parquet(str(tmp_path / "dwd" / "quarantine")).select("line").collect()
    assert sorted(r.line for r in left) == ["broken 1", "broken 2"]


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_if_present(spark, str(tmp_path / "empty"))


def test_only_dates_are_business_days(spark):
    days = spark.createDataFrame([("20260302",), ("null",), ("99999999",), (None,)], "dt string")
    assert [r.dt for r in days.where(members.is_day("dt")).collect()] == ["20260302"]

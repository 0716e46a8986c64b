"""Command-line jobs write their tables, and reruns leave the same tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from learnlake import jobs
from learnlake.plans.members import REPORT_COLUMNS, payment_history
from learnlake.plans.warehouse import update_payment_history_table
from learnlake.sources.files import write_day
from learnlake.sources.keyed import read_keyed
from tests.conftest import data_dir


def _rows(spark, path):
    return sorted(map(repr, spark.read.parquet(path).collect()))


def _keyed_rows(spark, path):
    return sorted(map(repr, read_keyed(spark, path).collect()))


def test_member_jobs_rerun_to_the_same_tables(spark):
    tables = data_dir("sf0.001")
    lake = tempfile.mkdtemp(prefix="learnlake-jobs-")
    args = ["--tables", tables, "--warehouse", lake]
    jobs.main(["member_profile", *args])
    jobs.main(["member_payment_history", *args])
    profile = os.path.join(lake, "dws", "member_profile")
    history = os.path.join(lake, "dws", "member_payment_history")
    first = (_rows(spark, profile), _keyed_rows(spark, history))
    jobs.main(["member_profile", *args])
    jobs.main(["member_payment_history", *args])
    assert (_rows(spark, profile), _keyed_rows(spark, history)) == first
    stored = read_keyed(spark, history)
    open_versions = stored.where(F.col("end_time") == F.to_date(F.lit("9999-12-31")))
    assert open_versions.count() == stored.select("uid", "dn").distinct().count()


def test_sales_job_strategies_write_the_same_rows(spark):
    tables = data_dir("sf0.001")
    written = []
    for strategy in ("broadcast", "salted"):
        lake = tempfile.mkdtemp(prefix="learnlake-jobs-")
        jobs.main(["sales_detail", "--tables", tables, "--warehouse", lake, "--strategy", strategy])
        written.append(_rows(spark, os.path.join(lake, "dws", "sales_detail")))
    assert written[0] == written[1] and written[0]


def test_rerun_day_loses_vanished_sites(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="learnlake-day-"), "report")
    rows = spark.createDataFrame([(1, "20260302", "webA"), (2, "20260302", "webB"), (3, "20260303", "webB")], "n long, dt string, dn string")
    for day in ("20260302", "20260303"):
        write_day(rows, path, day)
    write_day(rows.where("dn = 'webA'"), path, "20260302")
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [1, 3]


def test_member_counts_fill_six_tables(spark):
    lake = tempfile.mkdtemp(prefix="learnlake-jobs-")
    jobs.main(["member_profile", "--tables", data_dir("sf0.001"), "--warehouse", lake])
    profiles = spark.read.parquet(os.path.join(lake, "dws", "member_profile")).count()
    for column in REPORT_COLUMNS:
        counts = spark.read.parquet(os.path.join(lake, "ads", f"members_by_{column}"))
        assert counts.agg(F.sum("uid_count")).first()[0] == profiles


def test_late_and_repeated_days_give_the_same_history(spark):
    """Days come out of order and twice, the second time with a payment less; all rows are made up."""
    levels = spark.createDataFrame([(1, "gold", "webA")], "vip_id long, vip_level string, dn string")
    pays = [(u, 1, Decimal(u + d), f"2026030{d}", "webA") for u in range(1, 30) for d in range(1, 6) if (u + d) % 3]
    schema = "uid long, vip_id long, paymoney decimal(10,4), dt string, dn string"
    lake = tempfile.mkdtemp(prefix="learnlake-history-")
    final = [p for p in pays if p[:1] != (4,) or p[3] != "20260303"]
    for day, rows in (("20260302", pays), ("20260305", pays), ("20260303", pays), ("20260304", pays), ("20260303", final)):
        update_payment_history_table(spark, spark.createDataFrame(rows, schema), levels, day, lake, buckets=4)
    got = read_keyed(spark, os.path.join(lake, "dws", "member_payment_history"))
    want = payment_history(spark.createDataFrame(final, schema), levels, "20260305")
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))

"""Daily warehouse builds that write tables: dimensions, wide facts and reports.

Every write replaces only the (dt, dn) partitions it holds, so rerunning a
day leaves the same tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.plans import exams, members, sales
from learnlake.sources.files import write_day, write_partitioned
from learnlake.sources.keyed import NEW, KeyedTable, read_keyed, read_keyed_if_present


def _path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)


def build_exam_wide(spark: SparkSession, t: Mapping[str, DataFrame], dt: str, root: str,
                    paper_how: str = "left") -> DataFrame:
    """Write the five exam dimensions and the wide answer detail for ``dt``; return rows written per table."""
    dims = exams.exam_dims(t, dt, paper_how)
    counts = []
    for name, df in dims.items():
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        write_partitioned(df, _path(root, "dws", f"{name}_dim"), ["dt", "dn"])
        counts.append((f"{name}_dim", dt, df.count()))
        dims[name] = df
    stored = {n: spark.read.schema(dims[n].schema).parquet(_path(root, "dws", f"{n}_dim")).where(F.col("dt") == dt)
              for n in dims}
    detail = exams.answer_detail(t["answer"], stored, dt)
    write_partitioned(detail, _path(root, "dws", "answer_detail"), ["dt", "dn"])
    written = spark.read.schema(detail.schema).parquet(_path(root, "dws", "answer_detail")).where(F.col("dt") == dt).count()
    counts.append(("answer_detail", dt, written))
    for df in dims.values():
        df.unpersist()
    return spark.createDataFrame(counts, "table string, dt string, rows bigint")


def run_exam_reports(spark: SparkSession, t: Mapping[str, DataFrame], dt: str, root: str) -> DataFrame:
    """Write the seven exam reports for ``dt``; return one row per report with its row count."""
    dims = exams.exam_dims(t, dt, cache=True)
    answers = t["answer"].where(F.col("dt") == dt).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []
    try:
        for name, report in exams.exam_reports(answers, dims, dt).items():
            path = _path(root, "ads", name)
            write_day(report, path, dt)
            counts.append((name, dt, spark.read.schema(report.schema).parquet(path).where(F.col("dt") == dt).count()))
    finally:
        answers.unpersist()
        for d in dims.values():
            d.unpersist()
    return spark.createDataFrame(counts, "report string, dt string, rows bigint")


def build_member_day(spark: SparkSession, inputs: Mapping[str, DataFrame], dt: str, root: str) -> DataFrame:
    """Write the member profile, the top payers and six tables of member counts for ``dt``; return rows written per table."""
    profile = members.member_profile(dt=dt, **inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "member_profile": ("dws", profile),
            "top_paying_members": ("ads", members.top_paying_members(profile)),
        } | {f"members_by_{c}": ("ads", members.members_by(profile, c)) for c in members.REPORT_COLUMNS}
        counts = []
        for name, (layer, df) in outputs.items():
            write_day(df, _path(root, layer, name), dt)
            counts.append((name, dt, spark.read.schema(df.schema).parquet(_path(root, layer, name)).where(F.col("dt") == dt).count()))
    finally:
        profile.unpersist()
    return spark.createDataFrame(counts, "table string, dt string, rows bigint")


def update_payment_history_table(spark: SparkSession, payments: DataFrame, vip_levels: DataFrame, dt: str,
                                 root: str, buckets: int = 16) -> DataFrame:
    """Fold day ``dt`` into the stored payment history and return it.

    Only the buckets of members with payments on that day, now or in an
    earlier load of it, are read and written.  The old history stays readable
    until the new one is complete.
    """
    path = _path(root, "dws", "member_payment_history")
    table = KeyedTable(path, ["uid", "dn"], buckets)
    stored = read_keyed_if_present(spark, path)
    if stored is None:
        table.write(members.payment_history(payments, vip_levels, dt), combine=lambda both: both.drop(NEW))
        return read_keyed(spark, path)
    day = members.payment_day(payments, vip_levels, dt)
    # Members whose payments of an earlier load are gone are touched too, by a row without an amount.
    before = stored.where(F.col("start_time") == F.to_date(F.lit(dt), "yyyyMMdd")).select("uid", "dn", "start_time")

    def combine(both: DataFrame) -> DataFrame:
        return members.replace_payment_day(both.where(~F.col(NEW)), both.where(F.col(NEW) & F.col("loaded")), dt)
    table.write(day.withColumn("loaded", F.lit(True)).unionByName(before.withColumn("loaded", F.lit(False)), allowMissingColumns=True),
                combine=combine)
    return read_keyed(spark, path)


def build_sales_day(spark: SparkSession, courses: DataFrame, carts: DataFrame, payments: DataFrame, dt: str,
                    root: str, strategy: str = "auto") -> DataFrame:
    """Write the sales detail of ``dt``; return the rows written."""
    detail = sales.sales_detail(courses, carts, payments, dt, strategy)
    path = _path(root, "dws", "sales_detail")
    write_partitioned(detail, path, ["dt", "dn"])
    return spark.read.schema(detail.schema).parquet(path).where(F.col("dt") == dt)

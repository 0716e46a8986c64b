"""File, table and load round trips."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlake import queries
from learnlake.plans import loading, sales
from learnlake.session import scratch_path, warehouse_dir
from learnlake.sources import feeds as fd
from learnlake.sources import files
from learnlake.tables import read_table
from tests.conftest import assert_matches_sql, exchanges, rows_of, sql_rows


def test_csv_roundtrip(spark, tables):
    back = queries.csv_roundtrip(spark, tables)
    assert dict(back.dtypes)["city_id"] == "bigint"
    assert rows_of(back) == rows_of(read_table(spark, tables, "city_dim"))


def test_csv_tells_empty_text_from_null(spark):
    path = scratch_path(spark, "csv")
    df = spark.createDataFrame([(1, ""), (2, None), (3, " x "), (4, 'a "b", c')], "id bigint, name string")
    files.write_csv(df, path)
    assert rows_of(files.scan_csv(spark, path)) == rows_of(df)


def test_merged_schema(spark, tables):
    back = queries.merged_schema_read(spark, tables)
    rows = back.collect()
    assert len(rows) == read_table(spark, tables, "product_dim").count()
    assert all((r.key == 1) == (r.product_id % 2 == 1) for r in rows)
    assert all((r.product_name is None) == (r.key == 2) and (r.extend_info is None) == (r.key == 1) for r in rows)


def test_orc_text_and_catalog(spark, tables):
    products = read_table(spark, tables, "product_dim")
    assert rows_of(queries.orc_export(spark, tables)) == rows_of(products)
    assert rows_of(queries.catalog_table_load(spark, tables)) == rows_of(products)
    lines = read_table(spark, tables, "ad_click_log").select(F.col("line").alias("value"))
    assert rows_of(queries.text_export(spark, tables)) == rows_of(lines)


def test_external_table_drop_keeps_files(spark, tables):
    path = scratch_path(spark, "external")
    read_table(spark, tables, "city_dim").write.parquet(path)
    files.external_table(spark, "cities_ext", path)
    spark.sql("DROP TABLE cities_ext")
    assert spark.read.parquet(path).count() == read_table(spark, tables, "city_dim").count()


def test_compacted_write_file_limit(spark, tables):
    path = scratch_path(spark, "compact")
    answers = fd.ingest(read_table(spark, tables, "answer_feed"), fd.ANSWER)
    files.write_compacted(answers, path, ["dt"], files_per_partition=4, codec="zstd")
    for day in glob.glob(os.path.join(path, "dt=*")):
        written = glob.glob(os.path.join(day, "*.parquet"))
        assert 1 <= len(written) <= 4
        assert all(".zstd." in os.path.basename(f) for f in written)
    assert rows_of(spark.read.parquet(path).select(*answers.columns)) == rows_of(answers)


def test_member_load_counts_and_rerun(spark, tables, duck):
    first = {r.feed: tuple(r)[1:] for r in queries.member_detail_load(spark, tables).collect()}
    want, _ = sql_rows(duck, fd.feed_counts_sql(fd.MEMBER_FEEDS))
    assert sorted(repr((k,) + v) for k, v in first.items()) == want
    again = {r.feed: tuple(r)[1:] for r in queries.member_detail_load(spark, tables).collect()}
    assert again == first
    stored = loading.read_detail(spark, warehouse_dir(spark), "member_payment").count()
    assert stored == first["member_payment"][1]
    quarantine = loading.read_detail(spark, warehouse_dir(spark), "quarantine")
    assert quarantine.where("feed = 'member_payment'").count() == first["member_payment"][2]


def test_sales_load_writes_buckets_in_every_warehouse(spark, tables):
    specs = {n: read_table(spark, tables, n) for n in ("dim_feed", "sale_feed")}
    for warehouse in (tempfile.mkdtemp(prefix="learnlake-lake-") for _ in range(2)):
        counts = {r.feed: r for r in loading.load_feeds(spark, fd.SALE_FEEDS, specs, warehouse).collect()}
        assert set(counts) == {"sale_course", "cart", "course_payment"}
        cart, pay = (loading.read_bucketed(spark, warehouse, n) for n in ("cart", "course_payment"))
        assert (cart.count(), pay.count()) == (counts["cart"].accepted, counts["course_payment"].accepted)
        detail = sales.sales_detail(loading.read_detail(spark, warehouse, "sale_course"), cart, pay, "20260310", "bucketed")
        assert not [e for e in exchanges(detail) if "orderid" in e]
        # A later session finds the files again.
        spark.sql(f"DROP TABLE {loading.bucketed_name(warehouse, 'cart')}")
        assert loading.read_bucketed(spark, warehouse, "cart").count() == counts["cart"].accepted


def test_exam_reports_daily_rerun(spark, tables):
    first = {r.report: r.rows for r in queries.exam_reports_daily(spark, tables).collect()}
    again = {r.report: r.rows for r in queries.exam_reports_daily(spark, tables).collect()}
    assert first == again and len(first) == 7
    assert first["paper_averages"] == queries.paper_averages(spark, tables).count()


ROUND_TRIPS = [
    ("csv_roundtrip", queries.CSV_ROUNDTRIP_SQL),
    ("merged_schema_read", queries.MERGED_SCHEMA_READ_SQL),
    ("orc_export", queries.ORC_EXPORT_SQL),
    ("text_export", queries.TEXT_EXPORT_SQL),
    ("compacted_write", queries.COMPACTED_WRITE_SQL),
    ("publish_topic", queries.PUBLISH_TOPIC_SQL),
    ("exam_detail_load", loading.EXAM_DETAIL_LOAD_SQL),
    ("sales_detail_load", loading.SALES_DETAIL_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", ROUND_TRIPS, ids=[r[0] for r in ROUND_TRIPS])
def test_round_trips_match_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def test_stored_feed_tables_keep_text_days(spark, tables):
    queries.member_detail_load(spark, tables)
    stored = loading.read_detail(spark, warehouse_dir(spark), "member_payment")
    assert dict(stored.dtypes)["dt"] == "string"

"""Course sales detail: DuckDB SQL, strategy equivalence and plan shape.

Cart, course and payment rows built here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from learnlake import queries
from learnlake.plans import sales
from learnlake.tables import read_table
from tests.conftest import assert_matches_sql, exchanges, rows_of


def test_matches_duckdb_sql(spark, tables, duck):
    assert_matches_sql(queries.sales_detail(spark, tables), duck, sales.SALES_DETAIL_SQL)


@pytest.fixture(scope="module")
def inputs(spark, tables):
    sale_feed = read_table(spark, tables, "sale_feed")
    carts = sales.ingest_cart(sale_feed)
    return (sales.ingest_sale_course(read_table(spark, tables, "dim_feed")), carts,
            sales.ingest_course_payment(sale_feed), queries._latest_dt(carts))


def test_strategies_agree(inputs):
    courses, carts, pays, day = inputs
    base = rows_of(sales.sales_detail(courses, carts, pays, day, "shuffle"))
    for strategy in ("broadcast", "salted", "auto", "bucketed"):
        assert rows_of(sales.sales_detail(courses, carts, pays, day, strategy, salts=7)) == base


def test_unmatched_cart_keeps_its_keys(spark):
    carts = spark.createDataFrame([(99, "o1", None, None, None, "20260302", "webA")],
                                  "courseid bigint, orderid string, discount decimal(10,4), "
                                  "sellmoney decimal(10,4), createtime timestamp_ntz, dt string, dn string")
    courses = spark.createDataFrame([], "courseid bigint, coursename string, status string, pointlistid bigint, "
                                        "majorid bigint, chapterid bigint, chaptername string, edusubjectid bigint, "
                                        "edusubjectname string, teacherid bigint, teachername string, "
                                        "coursemanager string, money decimal(10,4), dt string, dn string")
    pays = spark.createDataFrame([], "orderid string, paymoney decimal(10,4), discount decimal(10,4), "
                                     "createtime timestamp_ntz, dt string, dn string")
    for strategy in ("shuffle", "broadcast", "salted", "bucketed"):
        row = sales.sales_detail(courses, carts, pays, "20260302", strategy).first()
        assert (row.courseid, row.orderid, row.dt, row.dn) == (99, "o1", "20260302", "webA")


def test_broadcast_plan_has_no_course_shuffle(inputs):
    courses, carts, pays, day = inputs
    plan = sales.sales_detail(courses, carts, pays, day, "broadcast")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(("name", "sql"), [("order_settlement", sales.ORDER_SETTLEMENT_SQL), ("course_sales_report", sales.COURSE_SALES_REPORT_SQL)])
def test_order_reports_match_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def test_orders_settle_without_a_shuffle(spark, tables):
    assert exchanges(queries.order_settlement(spark, tables)) == []


def test_orders_of_every_state(spark):
    cart = "courseid bigint, orderid string, discount decimal(10,4), sellmoney decimal(10,4), createtime timestamp_ntz, dt string, dn string"
    pay = "orderid string, paymoney decimal(10,4), discount decimal(10,4), createtime timestamp_ntz, dt string, dn string"
    carts = spark.createDataFrame([(1, o, None, m, None, "20260302", "webA") for o, m in (
        ("unpaid", None), ("paid", Decimal(5)), ("paid", Decimal(5)), ("repeated", Decimal(7)))], cart)
    payments = spark.createDataFrame([(o, Decimal(m), None, None, d, "webA") for o, m, d in (
        ("paid", 5, "20260303"), ("repeated", 7, "20260302"), ("repeated", 7, "20260303"), ("unordered", 1, "20260302"))], pay)
    got = {r["orderid"]: (r["courses"], r["payments"], r["state"]) for r in sales.order_settlement(carts, payments).collect()}
    assert got == {"unpaid": (1, 0, "unpaid"), "paid": (1, 1, "paid"), "repeated": (1, 2, "repeated"), "unordered": (0, 1, "unordered")}

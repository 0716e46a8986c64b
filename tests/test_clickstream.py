"""Clickstream analyses: agreement with DuckDB SQL and small hand-made cases.

The action and ad-click lines built in these tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from learnlake import queries
from learnlake.plans import clickstream
from learnlake.sources.logs import parse_action_log, parse_ad_clicks
from tests.conftest import assert_matches_sql

CASES = [
    ("top_categories", clickstream.TOP_CATEGORIES_SQL),
    ("category_action_counts", clickstream.CATEGORY_ACTION_COUNTS_SQL),
    ("top_sessions_per_category", clickstream.TOP_SESSIONS_PER_CATEGORY_SQL),
    ("page_conversion", clickstream.PAGE_CONVERSION_SQL),
    ("page_dwell_time", clickstream.PAGE_DWELL_TIME_SQL),
    ("top_ads_per_province", clickstream.TOP_ADS_PER_PROVINCE_SQL),
    ("top_products_per_area", clickstream.TOP_PRODUCTS_PER_AREA_SQL),
    ("word_count", clickstream.WORD_COUNT_SQL),
    ("keyword_search", clickstream.KEYWORD_SEARCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, tables, duck, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, tables), duck, sql)


def _line(session, page, time, category="-1", orders="null", pays="null", keyword="null", user="7"):
    return (f"2026-03-02_{user}_{session}_{page}_2026-03-02 {time}_{keyword}_{category}_-1_{orders}_null_"
            f"{pays}_null_3")


def _actions(spark, lines):
    return parse_action_log(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_parse_rejects_bad_lines(spark):
    lines = [
        _line("s1", 1, "00:00:00"),
        _line("s1", 1, "00:00:00").replace("_3", "_x"),     # city id not an integer
        _line("s1", 1, "00:00:00", keyword="a_b"),          # underscore breaks the field count
        _line("s1", 1, "2026-03-02").replace(" 2026-03-02", " 10:00"),  # bad time
    ]
    assert _actions(spark, lines).count() == 1


def test_page_conversion_example(spark):
    times = ["00:00:00", "00:00:01", "00:00:02", "00:00:03", "00:00:04"]
    pages = [1, 2, 1, 9, 2]
    acts = _actions(spark, [_line("s", p, t) for p, t in zip(pages, times)])
    rows = clickstream.page_conversion(acts).collect()
    assert [(r.from_page, r.to_page, r.rate) for r in rows] == [(1, 2, 0.5)]


def test_page_dwell_time_example(spark):
    acts = _actions(spark, [_line("s", 1, "00:00:00"), _line("s", 2, "00:00:10"), _line("s", 1, "00:00:30")])
    got = {(r.page_id, r.avg_ms) for r in clickstream.page_dwell_time(acts).collect()}
    assert got == {(1, 5000), (2, 20000)}


def test_next_event_crosses_time_buckets(spark):
    # A session spanning several buckets pairs events exactly like one ordered pass.
    times = [f"{h:02d}:{m:02d}:00" for h in range(0, 5) for m in (0, 30)]
    acts = _actions(spark, [_line("s", i % 7 + 1, t) for i, t in enumerate(times)])
    small = clickstream.page_dwell_time(acts, bucket_seconds=600).collect()
    whole = clickstream.page_dwell_time(acts, bucket_seconds=10 ** 7).collect()
    assert sorted(small) == sorted(whole)


def test_category_counts_count_list_items(spark):
    acts = _actions(spark, [
        _line("s", 1, "00:00:00", category="5"),
        _line("s", 1, "00:00:01", orders="5,5,6"),
        _line("s", 1, "00:00:02", pays="6"),
        _line("s", 1, "00:00:03", category="5", orders="6"),  # a click wins over the order
    ])
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count)
           for r in clickstream.category_action_counts(acts).collect()}
    assert got == {5: (2, 2, 0), 6: (0, 1, 1)}


def test_city_remark_example(spark):
    lines = []
    for city, n in ((1, 5), (2, 3), (3, 2)):
        lines += [_line("s", 1, "00:00:00").replace("_-1_-1_", "_4_100_").rsplit("_", 1)[0] + f"_{city}"] * n
    acts = _actions(spark, lines)
    products = spark.createDataFrame([Row(product_id=100, product_name="P", extend_info="{}")])
    cities = spark.createDataFrame([Row(city_id=i, city_name=n, area="north") for i, n in ((1, "A"), (2, "B"),
                                                                                       (3, "C"))])
    row = clickstream.top_products_per_area(acts, products, cities).collect()[0]
    assert (row.click_count, row.city_remark) == (10, "A50.0%, B30.0%, other 20.0%")


def test_keyword_search_is_case_sensitive(spark):
    acts = _actions(spark, [_line("s", 1, "00:00:00", keyword="Spark"), _line("s", 1, "00:00:01", keyword="spark sql")])
    rows = clickstream.keyword_search(acts, "spark").collect()
    assert [r.search_keyword for r in rows] == ["spark sql"]
    assert rows[0].action_time == dt.datetime(2026, 3, 2, 0, 0, 1)


def test_top_ads_ties_break_on_ad(spark):
    lines = ["1 P 1 1 3", "1 P 1 1 2", "1 P 1 1 1", "1 P 1 1 4", "1 P 1 1 4", "1 P 1 1", "1 P 1 1 x"]
    clicks = parse_ad_clicks(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = clickstream.top_ads_per_province(clicks, 3).collect()
    assert sorted((r.ad, r.clicks) for r in rows) == [(1, 1), (2, 1), (4, 2)]


def test_samples_stay_within_bounds(spark, tables):
    n = queries.sample_actions(spark, tables).count()
    total = spark.read.parquet(f"{tables}/action_log.parquet").count()
    assert abs(n - total * 0.1) <= 4 * (total * 0.1 * 0.9) ** 0.5
    assert queries.sample_actions(spark, tables).count() == n
    m = queries.oversample_actions(spark, tables).count()
    assert abs(m - total * 1.5) <= 4 * (total * 1.5) ** 0.5


def test_repartition_reports_partitions(spark, tables):
    laid = queries.repartition_by_key(spark, tables)
    from pyspark.sql import functions as F
    per_session = laid.groupBy("session_id").agg(F.count_distinct("partition_id").alias("n"))
    assert laid.select("partition_id").distinct().count() <= 8
    assert per_session.where("n > 1").count() == 0

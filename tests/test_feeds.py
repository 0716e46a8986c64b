"""Feed ingestion rules.

Feed lines below, including the broken ones, are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from learnlake.sources import feeds as fd
from learnlake.sources import topics
from learnlake.tables import read_table
from tests.conftest import rows_of, sql_rows


def _parse(spark, spec, lines):
    df = spark.createDataFrame([(spec.feed_value, x) for x in lines], "feed string, line string")
    return fd.parse_feed(fd.feed_lines(df, spec), spec)


def test_payment_rules(spark):
    lines = [
        '{"uid":1,"paymoney":"10.123456","siteid":0,"vip_id":2,"dt":"20260302","dn":"webA"}',
        '{"uid":"2","paymoney":5,"siteid":"0","vip_id":"2","dt":"20260302","dn":"webA","extra":1}',
        '{"uid":3,"paymoney":null,"dt":"20260302","dn":"webA"}',
        '{"uid":"null","paymoney":"1","dt":"20260302","dn":"webA"}',
        '{"uid":4,"paymoney":"1e3","dt":"20260302","dn":"webA"}',
        '{"uid":5,"paymoney":"abc","dt":"20260302","dn":"webA"}',
        '{"uid":6,"paymoney":"1","dn":"webA"}',
        '{"uid":7,"paymoney":"1","dt":"2026',
        "", "-", "null", "{}", "[1,2]",
    ]
    parsed = _parse(spark, fd.MEMBER_PAYMENT, lines)
    good = {r.uid: r for r in fd.accepted_rows(parsed, fd.MEMBER_PAYMENT).collect()}
    assert sorted(good) == [1, 2, 3]
    assert good[1].paymoney == Decimal("10.1235")
    assert good[2].paymoney == Decimal("5.0000") and good[2].vip_id == 2
    assert good[3].paymoney is None and good[3].vip_id == 0 and good[3].siteid == 0
    counts = fd.line_counts(parsed, fd.MEMBER_PAYMENT).first()
    assert (counts.lines, counts.accepted, counts.rejected) == (13, 3, 10)


def test_a_line_is_exactly_one_object(spark):
    row = '{"uid":%d,"paymoney":%s,"dt":"20260302","dn":"webA"}'
    good = [row % (1, "0.0005"), "\t" + row % (2, "7.50") + " \r", row % (3, "123456.7891"), row % (4, '"0.0005"'), row % (5, "-2")]
    bad = [row % (10, "1") + " junk", row % (11, "1") * 2, row % (12, "1") + "," + row % (13, "1"), (row % (14, "1")).replace('"', "'"),
           row % (15, "1e2"), row % (16, '"5.0E-4"'), row % (17, "1") + ",", row % (18, "1") + "]", "[" + row % (19, "1") + "]", row % (20, "true")]
    parsed = _parse(spark, fd.MEMBER_PAYMENT, good + bad)
    got = {r.uid: r.paymoney for r in fd.accepted_rows(parsed, fd.MEMBER_PAYMENT).collect()}
    assert got == {1: Decimal("0.0005"), 2: Decimal("7.5"), 3: Decimal("123456.7891"), 4: Decimal("0.0005"), 5: Decimal("-2")}


def test_only_values_of_the_outer_object_count(spark):
    row = '{%s"uid":%d,"paymoney":%s,"dt":"20260302","dn":"webA"%s}'
    good = [row % ('"extra":{"paymoney":5},', 1, '"7"', ""), row % ("", 2, "0.0005", ',"extra":[{"paymoney":1e2}]'), row % ('"extra":{"paymoney":1e2},', 3, "8.5", ""),
            row % ('"extra":{"paymoney":9},', 4, "null", ""), row % ('"note":"a { b",', 5, "1.25", "")]
    bad = [row % ('"extra":{},', 10, "1e2", ""), row % ("", 11, "1", "") + ",{}],{}", row % ("", 12, "1", "") + "],[{}"]
    got = {r.uid: r.paymoney for r in fd.accepted_rows(_parse(spark, fd.MEMBER_PAYMENT, good + bad), fd.MEMBER_PAYMENT).collect()}
    assert got == {1: Decimal("7"), 2: Decimal("0.0005"), 3: Decimal("8.5"), 4: None, 5: Decimal("1.25")}


def test_a_topic_value_is_exactly_one_object(spark):
    view = '{"page_id":%d,"ip":"1.2.3.4"}'
    play = ('{"uid":%d,"cwareid":1,"videoid":1,"chapterid":1,"edutypeid":1,"subjectid":1,"speed":1,"ts":0,"te":9000,"ps":0,"pe":9,'
            '"sourceType":"APP"}')
    rows = [(topic, 0, i, None, text) for topic, line in (("page_view", view), ("course_learn", play)) for i, text in enumerate(
        [line % 1, "\t" + line % 2, line % 3 + " junk", line % 4 + line % 5, (line % 6).replace('"', "'")])]
    records = spark.createDataFrame(rows, topics.RECORD_SCHEMA)
    assert {r.page_id for r in topics.parse_page_views(records).collect()} == {1, 2}
    assert {r.uid for r in topics.parse_plays(records).collect()} == {1, 2}


def test_misspelt_keys_are_one_field(spark):
    lines = ['{"pointid":1,"sequece":"a","score":"64.25","dt":"20260302","dn":"webA"}',
             '{"pointid":2,"sequence":"b","score":64.25,"dt":"20260302","dn":"webA"}']
    rows = {r.pointid: r for r in fd.accepted_rows(_parse(spark, fd.POINT, lines), fd.POINT).collect()}
    assert rows[1].sequence == "a" and rows[2].sequence == "b"
    assert rows[1].score == Decimal("64.3") == rows[2].score

    pays = ['{"orderid":"9","paymoney":"1","createitme":"2026-03-02 10:00:00","dt":"20260302","dn":"webA"}',
            '{"orderid":"8","paymoney":"1","createtime":"2026-03-02 11:00:00","dt":"20260302","dn":"webA"}',
            '{"orderid":"7","paymoney":"1","createtime":"yesterday","dt":"20260302","dn":"webA"}',
            '{"paymoney":"1","dt":"20260302","dn":"webA"}']
    got = fd.accepted_rows(_parse(spark, fd.COURSE_PAYMENT, pays), fd.COURSE_PAYMENT).collect()
    assert sorted((r.orderid, r.createtime.hour) for r in got) == [("8", 11), ("9", 10)]


def test_text_kept_as_given(spark):
    line = '{"uid":1,"ad_id":2,"fullname":"  Éva 数据 ","phone":null,"dt":"20260302","dn":"webA"}'
    row = fd.accepted_rows(_parse(spark, fd.MEMBER, [line]), fd.MEMBER).first()
    assert row.fullname == "  Éva 数据 " and row.phone is None


@pytest.mark.parametrize("name", sorted(fd.ALL_FEEDS))
def test_feed_matches_duckdb_sql(spark, tables, duck, name):
    spec = fd.ALL_FEEDS[name]
    parsed = fd.parse_feed(fd.feed_lines(read_table(spark, tables, spec.table), spec), spec)
    want, _ = sql_rows(duck, fd.feed_accepted_sql(spec))
    assert rows_of(fd.accepted_rows(parsed, spec)) == want
    c = fd.line_counts(parsed, spec).first()
    assert c.lines == c.accepted + c.rejected


def test_every_line_is_accepted_or_rejected(spark, tables):
    for spec in fd.ALL_FEEDS.values():
        landing = read_table(spark, tables, spec.table)
        c = fd.line_counts(fd.parse_feed(fd.feed_lines(landing, spec), spec), spec).first()
        assert c.lines == fd.feed_lines(landing, spec).count() == c.accepted + c.rejected

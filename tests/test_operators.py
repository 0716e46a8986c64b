"""Reusable operators against brute-force or plain-Spark versions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlake.functions import ipv4_to_long
from learnlake.operators.aggregates import integer_mean_by_key, salted_count, sum_of_bucket_max
from learnlake.operators.joins import (
    broadcast_if_small,
    cogroup_lists,
    join_ip_range,
    hot_keys,
    join_salted,
    merge_totals,
)
from learnlake.operators.sequence import with_next_event
from tests.conftest import rows_of


def test_next_event_equals_one_ordered_pass(spark):
    rng = random.Random(3)
    rows = [(f"s{rng.randint(0, 5)}", rng.randint(0, 30_000), i, rng.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "s string, t long, id long, page long").withColumn(
        "ts", F.timestamp_seconds("t"))
    got = with_next_event(df, ["s"], "ts", ["id"], ["page", "id"], bucket_seconds=900)
    w = Window.partitionBy("s").orderBy("ts", "id")
    want = df.withColumn("next_page", F.lead("page").over(w)).withColumn("next_id", F.lead("id").over(w))
    cols = ["s", "id", "page", "next_page", "next_id"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_ip_range_join_matches_between(spark):
    rng = random.Random(5)
    starts = sorted(rng.sample(range(0, 2 ** 32 - 300_000, 5_000), 200))
    ranges = [(s, s + rng.randint(0, 4_000) + (200_000 if i % 37 == 0 else 0), f"p{i}")
              for i, s in enumerate(starts)]
    ranges = [r for i, r in enumerate(ranges) if i == 0 or r[0] > ranges[i - 1][1]]
    blocks = spark.createDataFrame(ranges, "ip_start long, ip_end long, province string")
    ips = [f"{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}"
           for _ in range(300)] + ["1.2.3", "300.1.1.1", "a.b.c.d", None]
    events = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id long, ip string")
    got = join_ip_range(events, ipv4_to_long("ip"), blocks, carry=["province"]).select("id", "province")
    addr = events.withColumn("a", ipv4_to_long("ip"))
    want = (addr.join(blocks, (addr.a >= blocks.ip_start) & (addr.a <= blocks.ip_end), "left")
            .select("id", "province"))
    assert rows_of(got) == rows_of(want)


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(60))] + [(9, 99), (0, 1)],
                                 "k long, v long")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (1, "b2")], "k long, name string")
    assert rows_of(join_salted(fact, dim, ["k"], "left", salts=5)) == rows_of(fact.join(dim, ["k"], "left"))


def test_only_hot_keys_are_spread(spark):
    fact = spark.range(10_000).selectExpr("if(id % 3 = 0, 7, id) as k", "id as v")
    dim = spark.range(10_000).selectExpr("id as k", "concat('n', id) as name")
    hot = hot_keys(fact, ["k"], 0.1)
    assert spark.range(8).selectExpr("xxhash64(id) as h").collect()[7]["h"] in hot and len(hot) <= 10
    assert rows_of(join_salted(fact, dim, ["k"], "left", salts=50, hot_share=0.1)) == rows_of(fact.join(dim, ["k"], "left"))


def test_broadcast_if_small_falls_back(spark):
    df = spark.range(10)
    small = broadcast_if_small(df, max_rows=100)
    large = broadcast_if_small(df, max_rows=5)
    assert small.count() == large.count() == 10


def test_merge_totals_and_cogroup(spark):
    history = spark.createDataFrame([(1, 5), (None, 2)], "p long, num long")
    delta = spark.createDataFrame([(1, 1), (2, 3), (None, 1)], "p long, num long")
    got = {r.p: r.num for r in merge_totals(history, delta, ["p"]).collect()}
    assert got == {1: 6, 2: 3, None: 3}
    a = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, x string")
    b = spark.createDataFrame([(1, "aa"), (3, "bb"), (2, "cc")], "k long, y string")
    got = {r.k: (r.x_list, r.y_list) for r in cogroup_lists(a, b, "k", "x", "y").collect()}
    assert got == {1: (["a", "b"], ["aa"]), 2: (["c"], ["cc"]), 3: ([], ["bb"])}


def test_bucket_maxima(spark):
    keyed = spark.createDataFrame([("a", 0, 3), ("a", 0, 2), ("c", 0, 4), ("b", 1, 3), ("c", 1, 6), ("c", 1, 8)],
                                  "k string, b int, v long")
    got = {r.k: r.total for r in sum_of_bucket_max(keyed, ["k"], "b", "v").collect()}
    assert got == {"a": 3, "b": 3, "c": 12}
    flat = spark.createDataFrame([(0, 10), (1, 20), (1, 30), (2, 40), (3, 50), (3, 60)], "b int, v long")
    assert sum_of_bucket_max(flat, [], "b", "v").first().total == 140


def test_salted_count_and_integer_mean(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1)], "k string, v long")
    assert {r.k: r["count"] for r in salted_count(df, ["k"], salts=4).collect()} == {"a": 50, "b": 1}
    scores = spark.createDataFrame([("a", 88), ("a", 91), ("a", 95), ("b", 95), ("b", 93), ("b", 98)],
                                   "k string, v long")
    assert {r.k: r.mean for r in integer_mean_by_key(scores, ["k"], "v").collect()} == {"a": 91, "b": 95}


def test_user_mean_is_callable_from_sql(spark):
    from learnlake.operators.udaf import register_user_mean
    register_user_mean(spark)
    spark.createDataFrame([(1, 20), (1, 30), (1, 40), (2, 5)], "k long, age long").createOrReplaceTempView("ages")
    got = {r.k: r.m for r in spark.sql("SELECT k, user_mean(age) AS m FROM ages GROUP BY k").collect()}
    assert got == {1: 30.0, 2: 5.0}


def test_bucketed_coverage_equals_one_pass(spark):
    from learnlake.operators.intervals import merge_intervals, new_coverage
    rng = random.Random(11)
    rows = []
    for key in range(6):
        for i in range(60):
            a = rng.randint(0, 500)
            rows.append((key, a, a + rng.randint(0, 90), i))
    df = spark.createDataFrame(rows, "k long, s long, e long, t long")
    narrow = new_coverage(df, ["k"], "s", "e", tiebreak=["t"], bucket_width=7).select("k", "t", "new")
    whole = new_coverage(df, ["k"], "s", "e", tiebreak=["t"], bucket_width=10 ** 9).select("k", "t", "new")
    assert rows_of(narrow) == rows_of(whole)
    assert rows_of(merge_intervals(df, ["k"], "s", "e", bucket_width=7)) == \
        rows_of(merge_intervals(df, ["k"], "s", "e", bucket_width=10 ** 9))

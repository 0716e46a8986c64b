"""Keyed tables: one current row per key, whole versions only, and nothing kept that no version names."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlake.sources.keyed import KeyedTable, committed_note, read_keyed, read_keyed_if_present
from tests.conftest import rows_of

SCHEMA = "k string, v long, note string"


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="learnlake-keyed-"), "table")


def test_newer_rows_replace_older_ones(spark, path):
    table, want = KeyedTable(path, ["k"], buckets=5), {}
    for batch in range(6):
        rows = {None if i == 0 else f"k{i * (batch + 1) % 11}": (batch * 100 + i, None) for i in range(7)}
        assert table.write(spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA), batch)
        want |= rows
        assert {r["k"]: (r["v"], r["note"]) for r in read_keyed(spark, path).collect()} == want
        assert read_keyed(spark, path).count() == len(want)
        assert not KeyedTable(path, ["k"], buckets=5).write(spark.createDataFrame([("k1", -1, None)], SCHEMA), batch)


def test_a_failed_batch_leaves_the_last_version(spark, path):
    table = KeyedTable(path, ["k"], buckets=3)
    table.write(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], SCHEMA), 0, note="first")
    broken = spark.createDataFrame([("a", 0, "x"), ("c", 3, "z")], SCHEMA).withColumn("v", F.expr("if(v = 0, raise_error('made up'), v)"))
    with pytest.raises(Exception, match="made up"):
        table.write(broken, 1, note="second")
    assert rows_of(read_keyed(spark, path)) == ["('a', 1, 'x')", "('b', 2, 'y')"]
    assert committed_note(spark, path) == "first"
    table.write(spark.createDataFrame([("a", 5, "x")], SCHEMA), 1, note="second")
    assert rows_of(read_keyed(spark, path)) == ["('a', 5, 'x')", "('b', 2, 'y')"]


def test_replaced_tables_and_old_files(spark, path):
    assert read_keyed_if_present(spark, path) is None
    table = KeyedTable(path, [], buckets=1)
    for batch in range(8):
        table.write(spark.createDataFrame([(f"r{i}", batch, None) for i in range(3 if batch < 7 else 0)], SCHEMA), batch, replace=True)
        assert read_keyed(spark, path).count() == (3 if batch < 7 else 0)
    assert len(os.listdir(os.path.join(path, "versions"))) <= 3
    assert sum("part" in f for _, _, files in os.walk(os.path.join(path, "rows")) for f in files if f.endswith(".parquet")) <= 2
    assert read_keyed(spark, path).columns == ["k", "v", "note"]


def test_a_new_stream_counts_its_batches_anew(spark, path):
    KeyedTable(path, ["k"], writer="one").write(spark.createDataFrame([("a", 1, None)], SCHEMA), 7)
    assert KeyedTable(path, ["k"], writer="two").write(spark.createDataFrame([("a", 2, None)], SCHEMA), 0)
    assert read_keyed(spark, path).first()["v"] == 2

"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from learnlake.session import get_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="learnlake-test-")
    session = get_session("learnlake-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.learnlake.warehouse.dir": os.path.join(scratch, "lake"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables):
    con = duckdb.connect()
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(repr(tuple(_norm(x) for x in r)) for r in df.select(*cols).collect())


def sql_rows(con, sql: str, drop=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return sorted(repr(tuple(_norm(r[i]) for i in keep)) for r in res.fetchall()), [names[i] for i in keep]


def assert_matches_sql(df, con, sql: str, drop=()):
    """The DataFrame has the SQL result's columns and exactly its rows (as a multiset)."""
    want, names = sql_rows(con, sql, drop)
    assert [c for c in df.columns if c not in drop] == names
    got = rows_of(df, drop)
    assert len(got) == len(want)
    assert got == want


def exchanges(df) -> list[str]:
    """The shuffles that ``df`` is planned with."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]

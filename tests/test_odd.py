"""Every query with DuckDB SQL also agrees on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from learnlake import queries
from tests import test_clickstream, test_exams, test_members, test_metrics
from tests.conftest import assert_matches_sql

CASES = ([(n, s, ()) for n, s in test_clickstream.CASES + test_members.CASES + test_exams.CASES]
         + list(test_metrics.CASES))


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    for name in os.listdir(odd):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{odd}/{name}')")
    return con


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_duckdb_sql(spark, odd, odd_duck, name, sql, drop):
    assert_matches_sql(getattr(queries, name)(spark, odd), odd_duck, sql, drop=drop)

"""Each query with DuckDB SQL stating its result is compared with that SQL,
as a multiset of rows, on the test tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from scriptorium.plans import jobs
from scriptorium.plans.oracle_sql import oracle_sql

TABLES = ["topic_messages", "consumer_commits", "consumer_groups", "doc_files"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(oracle_sql()))
def test_query_matches_sql(spark, tables, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(oracle_sql()[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, tables).collect())
    assert got == expected

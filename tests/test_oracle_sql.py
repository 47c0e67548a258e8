"""Each query that has reference SQL must return the same rows as that SQL run by DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from starmart import jobs
from starmart.plans.oracle import oracle_queries
from starmart.sources.feeds import FEEDS

SQL = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for table in [f.table for f in FEEDS] + ["landing_lines"]:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{table}.parquet')")
        connections[folder] = con
    return connections


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, data_dir, name, folder):
    expected = _rows(duck[folder].execute(SQL[name]).fetchall())
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    got = _rows(df.collect())
    assert len(got) == len(expected)
    assert got == expected

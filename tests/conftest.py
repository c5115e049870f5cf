"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from riskloom.session import build_session
from riskloom.sources.tables import TABLES, table_path


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskloom-tests-")
    session = build_session(
        master="local[*]",
        app_name="riskloom-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": scratch,
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, key_len: int, digits: int = 9, tol: float = 1e-6):
    """Compare two row lists as sets keyed by their first ``key_len`` fields."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    ea = {r[:key_len]: r for r in e}
    mismatches = []
    for r in a:
        other = ea.get(r[:key_len])
        if other is None or not _close(r, other, tol):
            mismatches.append((r, other))
    assert not mismatches, f"{len(mismatches)} mismatches, first: {mismatches[:3]}"


def check_against_sql(spark_df, con, sql, columns, key_len, digits=9, tol=1e-6):
    assert_same_rows(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), key_len, digits, tol)

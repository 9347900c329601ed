"""Shared fixtures: one local Spark session, the test tables, and a DuckDB view of them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tidyspark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="tidyspark-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_base() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(base):
    con = duckdb.connect()
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, name)}')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidyspark-test-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

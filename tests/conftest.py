"""Shared fixtures: one local Spark session, DuckDB views, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("src_customers", "src_products", "src_orders", "src_order_items", "order_extracts")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield session


@pytest.fixture
def warehouse():
    return tempfile.mkdtemp(prefix="ledgerline-wh-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, source_dir: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a multiset (or a list)."""
    got = spark_rows(df)
    con = duck(source_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, (df.columns, cols)
    if ordered:
        assert [tuple(map(_norm, r)) for r in got] == [tuple(map(_norm, r)) for r in want]
    else:
        g, w = rows_of(got), rows_of(want)
        missing, extra = w - g, g - w
        assert not missing and not extra, (
            f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")

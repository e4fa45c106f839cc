"""Shared fixtures: a local Spark session and a DuckDB connection over the
same input tables.  The folder holding sf0.001, sf0.01 and sf0.1 comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="feedlake-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("feedlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", ckpt)
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="feedlake-run-")


def tables_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def duck(tables: str):
    """DuckDB connection with every Parquet table of a folder as a view."""
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return con


def norm(v):
    """Comparable form of a value from either engine."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(seq) -> list:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def assert_same_rows(got, expected, limit: int = 5):
    g, e = rows(got), rows(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only ours: {sorted(gs - es, key=repr)[:limit]}; "
                             f"only expected: {sorted(es - gs, key=repr)[:limit]}")

"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[8]").appName("starmart-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "America/Los_Angeles"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


TABLES = ("listen_events", "song_records", "log_files", "song_files", "log_jsonpaths")


def duckdb_rows(source_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def normalise(rows, cols, drop=()):
    keep = [i for i, c in enumerate(cols) if c not in drop]
    out = [tuple(_norm(r[i]) for i in keep) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same_rows(df, source_dir: str, sql: str, drop=()):
    """The DataFrame and the DuckDB query return the same bag of rows (``drop`` ignored)."""
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    assert [c for c in s_cols if c not in drop] == [c for c in d_cols if c not in drop]
    a = normalise(s_rows, s_cols, drop)
    b = normalise(d_rows, d_cols, drop)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b

"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
comparison helper."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ["friend_lists", "profile_lines", "businesses", "reviews", "review_log", "posts", "lexicon", "ratings"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("agora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> list:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    got, want = rows_of(df), duckdb_rows(sql, data_dir)
    assert len(got) == len(want)
    assert got == want

"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "district", "demografi", "data_services", "favorite_place", "australian_accident",
    "australian_property", "australian_population", "dag_runs", "task_instances", "poi_deliveries",
    "customer", "orders", "events",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return data_root()


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    """The scale the query tests run at."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkmart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sparkmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A new folder for one test's own output."""
    return tempfile.mkdtemp(prefix="sparkmart-case-")


def _duck_connection(source_dir: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(source_dir: str, sql: str, tables=TABLES) -> list[tuple]:
    return _duck_connection(source_dir, tables).execute(sql).fetchall()


def duck_columns(source_dir: str, sql: str, tables=TABLES) -> list[str]:
    """Column names of the DuckDB statement's result."""
    return [d[0] for d in _duck_connection(source_dir, tables).execute(sql).description]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "as_integer_ratio"):
        return ("f", round(float(v), 6))
    return ("s", str(v))


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_multiset(actual, expected):
    a = sorted(norm_rows(actual), key=repr)
    e = sorted(norm_rows(expected), key=repr)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  spark : {x}\n  oracle: {y}"


def assert_same_sequence(actual, expected):
    a = norm_rows(actual)
    e = norm_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  spark : {x}\n  oracle: {y}"

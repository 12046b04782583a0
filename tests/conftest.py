"""Shared fixtures: one local Spark session, the table folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import SparkSession

PACKAGE_DIR = pathlib.Path(__file__).resolve().parent.parent / "tunecast"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tunecast-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tunecast-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> pathlib.Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return pathlib.Path(root)


def reference_sql(name: str) -> str:
    """The reference SQL file named for a query, kept beside its code in the package."""
    hits = sorted(PACKAGE_DIR.rglob(f"{name}.sql"))
    assert hits, f"no reference SQL for {name}"
    return hits[0].read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Sums of large numbers depend on their order in the last digits.
        return round(v, 9) if abs(v) < 1000 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _row_key(r: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in r)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as bags of rows (order ignored, repeats counted)."""
    return sorted(a, key=_row_key) == sorted(b, key=_row_key)

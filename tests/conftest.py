"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Mapping
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

TABLES = ("engine_readings", "voyage_readings", "channel_ranges")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` (next to them)."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keelson-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keelson-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Mapping):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if v.__class__.__name__ == "Decimal":
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if isinstance(v, datetime):
        return (3, v.isoformat())
    if isinstance(v, (int, bool)):
        return (1, float(v))
    return (4, str(v))


def _close(a, b, tol=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol=1e-7):
    """Compare two bags of rows: same size and, after sorting, equal values within ``tol``."""
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_sort_key)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"row {i} differs:\nspark     {x}\nreference {y}"

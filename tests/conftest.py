"""Shared fixtures: one local session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[4]").appName("sensorium-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "4g")
         .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


TABLES = ("stations", "sites", "sensors", "measurements", "reading_payloads", "station_payloads",
          "weather_payloads", "model_registry", "training_runs", "forecast_log")


def duckdb_rows(base: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if digits is None:
            return v
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows):
    """Rows with comparable values, ordered by a key that ignores float noise."""
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: repr(tuple(_norm(x, 4) for x in r)))


def assert_same_rows(df, base, sql, float_tol=1e-6):
    """Compare a Spark result with a DuckDB statement, order-insensitively."""
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize([tuple(r) for r in df.collect()])
    exp = normalize(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b) and all(
                    math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol)
                    if isinstance(x, float) and isinstance(y, float) else x == y
                    for x, y in zip(a, b)), (g, e)
            else:
                assert a == b, (g, e)

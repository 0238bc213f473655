"""Shared fixtures: one local Spark session, the test-table folders, and a DuckDB comparer."""

from __future__ import annotations

import json
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("prepflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="prepflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchall()


def _norm(v, tol_digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, tol_digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol_digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), tol_digits) for x in v.toArray())
    if isinstance(v, Decimal):
        return round(float(v), tol_digits) + 0.0
    return v


def normalized(rows, json_cols=(), tol_digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, JSON strings parsed (key order kept)."""
    out = []
    for r in rows:
        vals = list(r)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = json.dumps(json.loads(vals[i]), sort_keys=False)
        out.append(tuple(_norm(v, tol_digits) for v in vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, folder: str, sql: str, json_cols=(), tol_digits: int = 6) -> None:
    """The DataFrame and the DuckDB SQL return the same multiset of rows."""
    got = normalized([tuple(r) for r in spark_df.collect()], json_cols, tol_digits)
    want = normalized(duck_rows(folder, sql), json_cols, tol_digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

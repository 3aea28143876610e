"""Shared test support: a local Spark session, the test tables, a DuckDB runner.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "sensor_readings",
    "stations",
    "buildings",
    "energy_readings",
    "health_records",
    "city_air",
    "pollutant_measurements",
    "countries",
)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("aeriscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``base`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, sql: str, base: str, rel: float = 1e-9, abs_tol: float = 1e-9, sort_by=None):
    """The Spark result equals the DuckDB result, row for row, in any order.

    Columns are matched by name; doubles are compared with a tolerance.
    """
    cols, drows = duck_rows(sql, base)
    srows_raw = spark_df.collect()
    scols = spark_df.columns
    assert sorted(scols) == sorted(cols), (scols, cols)
    idx = [cols.index(c) for c in scols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    srows = [tuple(_norm(v) for v in r) for r in srows_raw]
    assert len(srows) == len(drows), (len(srows), len(drows))
    key_idx = [scols.index(c) for c in sort_by] if sort_by else list(range(len(scols)))

    def k(r):
        return _key([r[i] for i in key_idx] + ([] if sort_by else []))

    srows.sort(key=k)
    drows.sort(key=k)
    for s, d in zip(srows, drows):
        for c, a, b in zip(scols, s, d):
            assert _close(a, b, rel, abs_tol), (c, s, d)


def bytes_shuffled(df) -> int:
    """Bytes of rows that a DataFrame's plan sent between tasks, once it is computed."""

    def below(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return below(plan.executedPlan())
        if plan.nodeName() in ("ResultQueryStage", "ShuffleQueryStage", "BroadcastQueryStage"):
            return below(plan.plan())
        own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
        return own + sum(below(plan.children().apply(k)) for k in range(plan.children().size()))

    return below(df._jdf.queryExecution().executedPlan())

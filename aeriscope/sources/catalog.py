"""Named inputs: load what exists, report what does not.

A catalog entry is a (name, path) pair. Loading reads each table's schema
and row count (Parquet answers the count from file footers), registers the
table as a temporary view under its name, and records a status row. A
missing or unreadable entry is reported and never stops the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote

STATUS_SCHEMA = "name string, loaded boolean, rows bigint, error string"


def _open(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    df = spark.read.format(fmt).load(path)
    _ = df.schema
    return df


def _message(e: Exception) -> str:
    text = str(e).strip().splitlines()
    first = text[0] if text else ""
    return f"{type(e).__name__}: {first}" if first else type(e).__name__


def load_catalog(
    spark: SparkSession,
    entries: Sequence[tuple[str, str]],
    fmt: str = "parquet",
    register: bool = True,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every entry that reads; return the tables and a status table.

    Status columns: name, loaded, rows (null when not loaded), error (null
    when loaded, else a message). Loaded tables are registered as temporary
    views under their names, whatever characters these hold, when ``register``
    is set. A table that can't be registered counts as not loaded.
    """
    tables: dict[str, DataFrame] = {}
    status = []
    for name, path in entries:
        try:
            df = _open(spark, path, fmt)
            rows = df.count()
            if register:
                df.createOrReplaceTempView(quote(name))
        except Exception as e:
            status.append((name, False, None, _message(e)))
            continue
        tables[name] = df
        status.append((name, True, rows, None))
    return tables, spark.createDataFrame(status, STATUS_SCHEMA)


class MissingInputsError(RuntimeError):
    """Raised when some required inputs cannot be read; names all of them."""

    def __init__(self, missing: Mapping[str, str]):
        self.missing = dict(missing)
        detail = "; ".join(f"{n} ({m})" for n, m in self.missing.items())
        super().__init__(f"missing or unreadable inputs: {', '.join(self.missing)} -- {detail}")


def load_required(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Open every required input, or fail once naming every missing one.

    Returns the tables and a lazy (name, rows) table of their row counts.
    """
    tables: dict[str, DataFrame] = {}
    missing: dict[str, str] = {}
    for name, path in paths.items():
        try:
            tables[name] = _open(spark, path, fmt)
        except Exception as e:
            missing[name] = _message(e)
    if missing:
        raise MissingInputsError(missing)
    counts = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return tables, counts

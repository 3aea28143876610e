"""Column selection, renaming and row filters.

These read only the schema to decide what to keep, so they start no job;
the filters are plain predicates that Spark pushes into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.names import quote


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns."""
    return df.select(*[quote(c) for c in numeric_columns(df)])


def available_columns(df: DataFrame, candidates: Sequence[str], numeric: bool = True) -> list[str]:
    """The candidates that exist (and are numeric when ``numeric``), in candidate order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        c for c in candidates if c in types and (not numeric or isinstance(types[c], T.NumericType))
    ]


def select_available(df: DataFrame, candidates: Sequence[str], numeric: bool = True) -> DataFrame:
    return df.select(*[quote(c) for c in available_columns(df, candidates, numeric)])


def first_measures(df: DataFrame, n: int = 7, exclude: Sequence[str] = ()) -> list[str]:
    """The first ``n`` columns that are not text (nor in ``exclude``), in table order."""
    out = [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (T.StringType, T.BooleanType)) and f.name not in exclude
    ]
    return out[:n]


def split_columns_by_name(
    df: DataFrame, markers: Sequence[str] = ("Index", "Symptoms"), exclude: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """(predictors, outcomes): names containing a marker (case-sensitive) are
    outcomes, the rest predictors; both in table order."""
    names = [c for c in df.columns if c not in exclude]
    outcomes = [c for c in names if any(m in c for m in markers)]
    return [c for c in names if c not in outcomes], outcomes


def rename_key(df: DataFrame, position: int = 0, name: str = "Date") -> DataFrame:
    """Rename the column at ``position`` to ``name``; the others are the measures."""
    old = df.columns[position]
    return df.withColumnRenamed(old, name)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with lo <= col <= hi (both ends inclusive; a missing bound is open);
    null values fall out."""
    c = F.col(quote(col))
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.filter(cond)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.filter(F.col(quote(col)) == F.lit(value))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(quote(c)) for c in order_by]).limit(n)


def scatter_points(df: DataFrame, x: str, y: str, group: str | None = None) -> DataFrame:
    """The (x, y[, group]) points of rows where x and y are present."""
    cols = [x, y] + ([group] if group and group in df.columns else [])
    return df.select(*[quote(c) for c in cols]).filter(F.col(quote(x)).isNotNull() & F.col(quote(y)).isNotNull())


def group_mean(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per non-null ``key`` (a group whose values are all
    null keeps a null mean) with the row count."""
    name = name or f"mean_{value}"
    return (
        df.filter(F.col(quote(key)).isNotNull())
        .groupBy(F.col(quote(key)).alias(key))
        .agg(F.avg(F.col(quote(value)).cast("double")).alias(name), F.count(F.lit(1)).alias("rows"))
    )

"""Joins that keep both sides' columns apart.

Spark picks the strategy: a side whose measured size is under the broadcast
threshold is broadcast at run time by adaptive execution, otherwise both
sides shuffle on the keys and skewed keys are split by the adaptive skew
join. No side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on the ``on`` columns; other names present on both sides get
    the suffixes (left, right), like ``pandas.merge``."""
    on = list(on)
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(quote(c)).alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    rsel = [F.col(quote(c)).alias(c + suffixes[1] if c in shared else c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on, how)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (default: every column)."""
    cols = list(df.columns if cols is None else cols)
    cond = None
    for c in cols:
        term = F.col(quote(c)).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null matches null; the keys come from ``left``."""
    renamed = right.select(*[F.col(quote(c)).alias(f"_right_{c}" if c in keys else c) for c in right.columns])
    same = [F.col(quote(k)).eqNullSafe(F.col(quote(f"_right_{k}"))) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])

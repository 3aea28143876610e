"""Reshaping of tables into the long and summed forms that charts read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote


def series_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per id tuple and metric: the ids, metric (name) and value (double)."""
    return df.select(*[quote(i) for i in ids], *[F.col(quote(m)).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), "metric", "value"
    )


def signed_totals(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: sum of positive values, sum of negative values (0 if none),
    net = positive + negative, and rows."""
    v = F.col(quote(value))
    g = df.groupBy(quote(key)).agg(
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).alias("positive"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).alias("negative"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(quote(key), "positive", "negative", (F.col("positive") + F.col("negative")).alias("net"), "rows")

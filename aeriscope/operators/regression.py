"""Least squares on many predictors, fitted from sums that Spark merges.

The rows are reduced to co-moment states of all pairs of columns (see
``aeriscope.operators.comoments``), one small set per group. Solving a group's
equations then takes a matrix of predictors by predictors, whatever its number
of rows. Where predictors are constant or follow from each other, the smallest
coefficients that fit are taken, so fitted values are always unique.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.operators import comoments


def regression_pairs(predictors: Sequence[str], target: str) -> list[tuple[str, str]]:
    """The pairs of columns whose states a fit needs."""
    cols = [*predictors, target]
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def coefficients(states: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    """Per group of ``by``: ``intercept`` and ``slopes`` from its merged states.

    ``size`` is the number of predictors; ``pair`` numbers the states in the
    order of :func:`regression_pairs`. The columns must have no nulls.
    """
    upper = np.triu_indices(size + 1)

    def solved(states: pa.Table) -> pa.Table:
        order = np.argsort(states.column("pair").to_numpy())
        at = {c: states.column(c).to_numpy()[order] for c in ("sxy", "mean_y", "low_y", "high_y")}
        cross, mean, spread = np.zeros((size + 1, size + 1)), np.zeros(size + 1), np.zeros(size + 1)
        cross[upper] = at["sxy"]
        cross += np.triu(cross, 1).T
        mean[upper[1]], spread[upper[1]] = at["mean_y"], at["high_y"] - at["low_y"]
        varies = np.flatnonzero(spread[:size] > 0)
        slopes = np.zeros(size)
        if len(varies):
            scale = np.sqrt(cross[varies, varies])
            related = cross[np.ix_(varies, varies)] / np.outer(scale, scale)
            slopes[varies] = np.linalg.pinv(related, rcond=1e-10, hermitian=True) @ (cross[varies, size] / scale) / scale
        groups = {b: states.column(b).slice(0, 1) for b in by}
        return pa.table({**groups, "intercept": [float(mean[size] - slopes @ mean[:size])], "slopes": pa.array([slopes.tolist()], pa.list_(pa.float64()))})

    kinds = ", ".join(f"{quote(b)} {states.select(quote(b)).schema[0].dataType.simpleString()}" for b in by)
    return states.filter("n > 0").groupBy(*[quote(b) for b in by]).applyInArrow(solved, f"{kinds}, intercept double, slopes array<double>")


def fitted(predictors: Sequence[str]) -> Column:
    """The fitted value of a row that carries ``intercept`` and ``slopes``."""
    value = F.col("intercept")
    for i, c in enumerate(predictors):
        value = value + F.col("slopes")[i] * F.col(quote(c)).cast("double")
    return value


def with_missing_flags(df: DataFrame, cols: Sequence[str], fill: dict[str, float]) -> tuple[DataFrame, list[str]]:
    """Replace missing values by ``fill`` and say in an extra column that they were missing.

    A fit on both gives missing values their own level. Returns the table and
    the names of all predictors.
    """
    flags = {f"{c}_missing": F.col(quote(c)).isNull().cast("double") for c in cols}
    values = {c: F.coalesce(F.col(quote(c)).cast("double"), F.lit(float(fill[c]))) for c in cols}
    return df.withColumns(flags | values), [*cols, *flags]

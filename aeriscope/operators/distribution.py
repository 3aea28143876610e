"""Distributions: equal-width histograms, kernel density, box statistics,
approximate quantiles.

Bin parameters come from one small aggregate; bins are then assigned by an
expression and counted with a partial aggregate, and empty bins come from a
generated spine that is unioned in before the count, so no join is needed.
Kernel density first collapses repeated values, so its cost grows with the
number of distinct values times the grid size, not with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.operators.quantiles import exact_quantiles


def _v(name: str) -> Column:
    return F.col(quote(name)).cast("double")


def _bin_of(v: Column, lo: float, width: float, nbins: int) -> Column:
    """Bin index of v for edges lo + i * width, closed on the left, the last
    bin closed on both ends. The estimate from division is corrected against
    the edges themselves so every value lands where the edges say."""
    est = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    est = F.least(F.greatest(est, F.lit(0)), F.lit(nbins - 1))
    lower = F.lit(lo) + est.cast("double") * F.lit(width)
    upper = F.lit(lo) + (est + 1).cast("double") * F.lit(width)
    return (
        F.when(v < lower, F.greatest(est - 1, F.lit(0)))
        .when((v >= upper) & (est < nbins - 1), est + 1)
        .otherwise(est)
    )


def equal_width_histogram(
    df: DataFrame,
    col: str,
    nbins: int,
    lo: float | None = None,
    hi: float | None = None,
) -> DataFrame:
    """Counts of the non-null values of ``col`` in ``nbins`` equal bins.

    Bins span [lo, hi] (default: the column's min and max) with width
    w = (hi - lo) / nbins; bin i holds lo + i w <= v < lo + (i + 1) w and the
    last bin also holds hi. Values outside [lo, hi] are not counted. When
    lo = hi there is one bin [lo, lo]. One row per bin, empty bins included:
    bin, lower, upper, count. No rows when there are no values.
    """
    v = _v(col)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    if lo is None or hi is None:
        row = values.agg(F.min("v"), F.max("v")).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    spark = df.sparkSession
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(lo), float(hi)
    selected = values.filter((F.col("v") >= lo) & (F.col("v") <= hi))
    if hi == lo:
        nbins, width = 1, 0.0
        assigned = selected.select(F.lit(0).alias("bin"), F.lit(1).alias("one"))
    else:
        width = (hi - lo) / nbins
        assigned = selected.select(_bin_of(F.col("v"), lo, width, nbins).alias("bin"), F.lit(1).alias("one"))
    spine = spark.range(nbins).select(F.col("id").cast("int").alias("bin"), F.lit(0).alias("one"))
    counts = assigned.unionByName(spine).groupBy("bin").agg(F.sum("one").cast("long").alias("count"))
    return counts.select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("upper")
        if width
        else F.lit(hi).alias("upper"),
        "count",
    )


def auto_bin_count(n: int, value_range: float, iqr: float) -> int:
    """NumPy's 'auto' rule: the smaller of the Sturges and Freedman-Diaconis
    widths, the latter floored at the range over 2 sqrt(n); ceil(range / width) bins."""
    if n <= 0 or value_range <= 0:
        return 1
    sturges = value_range / (math.log2(n) + 1.0)
    fd = max(2.0 * iqr * n ** (-1.0 / 3.0), value_range / (2.0 * math.sqrt(n)))
    width = min(sturges, fd)
    return max(1, math.ceil(value_range / width))


def histogram_auto(df: DataFrame, col: str) -> DataFrame:
    """Histogram of ``col`` with the automatically chosen number of equal bins.

    Bin edges are min + j (max - min) / k for j = 0 .. k; otherwise as
    ``equal_width_histogram``.
    """
    v = _v(col)
    row = df.select(v.alias("v")).agg(F.count("v"), F.min("v"), F.max("v")).first()
    n, lo, hi = row[0], row[1], row[2]
    q = exact_quantiles(df, v, [0.25, 0.75]).first()["q"] if n else None
    if not n:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    k = auto_bin_count(n, hi - lo, (q[1] - q[0]) if q else 0.0)
    return equal_width_histogram(df, col, k, lo, hi)


def kde(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` at ``points`` grid points from min to max.

    Bandwidth h = s n^(-1/5) (Scott), s the sample standard deviation.
    density(g) = (1/n) sum_j exp(-((g - x_j) / h)^2 / 2) / (h sqrt(2 pi)).
    One row per grid point: point, x, density. No rows when n < 2 or all
    values are equal (s = 0; tested on min and max, which are exact).
    Repeated values are collapsed to (value, count) first.
    """
    v = _v(col)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    row = values.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    n, s, lo, hi = row[0], row[1], row[2], row[3]
    spark = df.sparkSession
    if not n or n < 2 or hi <= lo:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    grid = distinct.select(
        "v", "w", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z")
    ).withColumn("x", F.lit(lo) + F.col("point").cast("double") * F.lit(step))
    z = (F.col("x") - F.col("v")) / F.lit(h)
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z)
    dens = grid.groupBy("point", "x").agg((F.sum(kernel) * F.lit(norm)).alias("density"))
    spine = spark.range(points).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(step)).alias("x"),
    )
    return spine.join(dens.withColumn("point", F.col("point").cast("int")).drop("x"), "point", "left").select(
        "point", "x", F.coalesce("density", F.lit(0.0)).alias("density")
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics of ``value`` per group of ``by``.

    Rows with a null value or a null key are left out. Per group: n, q1,
    median, q3 (linear interpolation at rank p(n - 1), see
    ``exact_quantiles``); lower_whisker = the
    smallest value >= q1 - 1.5 iqr; upper_whisker = the largest value <=
    q3 + 1.5 iqr; outliers = values outside the whiskers. The quartiles are
    one aggregate per group; the whiskers a second aggregate after joining
    the per-group fences back (one row per group).
    """
    by = list(by)
    rows = df.select(*[quote(b) for b in by], _v(value).alias("_v")).filter(F.col("_v").isNotNull())
    for b in by:
        rows = rows.filter(F.col(quote(b)).isNotNull())
    q = exact_quantiles(rows, F.col("_v"), [0.25, 0.5, 0.75], by=by, name="_q")
    q = q.select(
        *by,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *by, (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf")
    )
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_uf"))
    w = rows.join(fences, by).groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(w, by).select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each column with rank error at most n / accuracy.

    One row per column and p: column, p, value, n (exact non-null count).
    Each value is one of the column's values. All columns share one pass of
    mergeable sketches. No rows for a column without values.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(_v(c)).alias(f"n{i}"),
            F.percentile_approx(_v(c), list(probs), accuracy).alias(f"q{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(float(p)).alias("p"),
            F.col(f"q{i}")[k].alias("value"),
            F.col(f"n{i}").alias("n"),
        )
        for i, c in enumerate(cols)
        for k, p in enumerate(probs)
    ]
    return one.select(F.inline(F.array(*rows))).filter(F.col("n") > 0)


def approx_box(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles of ``value`` per group: n (exact), q1, median, q3.

    Sketches merge map-side, so a group with a third of all rows costs no
    more memory than a small one.
    """
    by = list(by)
    v = _v(value)
    rows = df.select(*[quote(b) for b in by], v.alias("_v")).filter(F.col("_v").isNotNull())
    g = rows.groupBy(*by).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))

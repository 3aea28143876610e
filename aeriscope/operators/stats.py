"""Correlation and least-squares operators built on one moments aggregate.

Every pair of columns is reduced to its co-moments (count, means, Sxx, Syy,
Sxy over the rows where both are non-null) by states that merge, so any number
of pairs and groups costs one pass and one small shuffle, and a hot group never
has to sit in one task. Pearson r, slope, intercept and R squared follow from
the moments; they are null, never an error, when fewer than two rows remain
or a side is constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.operators import comoments

MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy", "spread_x", "spread_y")


def _num(name: str) -> Column:
    return F.col(quote(name)).cast("double")


def _moment_aggs(x: str, y: str, tag: str) -> list[Column]:
    """Co-moment aggregates of one pair, for single-pair statistics."""
    xc, yc = _num(x), _num(y)
    sx, sy = _spread(xc, yc)
    return [
        F.regr_count(yc, xc).alias(f"n{tag}"),
        F.regr_avgx(yc, xc).alias(f"mean_x{tag}"),
        F.regr_avgy(yc, xc).alias(f"mean_y{tag}"),
        F.regr_sxx(yc, xc).alias(f"sxx{tag}"),
        F.regr_syy(yc, xc).alias(f"syy{tag}"),
        F.regr_sxy(yc, xc).alias(f"sxy{tag}"),
        sx.alias(f"spread_x{tag}"),
        sy.alias(f"spread_y{tag}"),
    ]


def _spread(x: Column, y: Column) -> tuple[Column, Column]:
    """Whether x and y take more than one value over the rows where both are
    non-null. Exact, unlike a variance: merged partial moments of a constant
    column can keep a rounding residue."""
    both = x.isNotNull() & y.isNotNull()
    return (
        F.max(F.when(both, x)) > F.min(F.when(both, x)),
        F.max(F.when(both, y)) > F.min(F.when(both, y)),
    )


def pearson_r(sxx: Column, syy: Column, sxy: Column, spread_x: Column | None = None, spread_y: Column | None = None) -> Column:
    """r from co-moments; null when either side is constant (or has no rows)."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    if spread_x is None:
        return r
    return F.when(spread_x & spread_y, r)


def ols_slope(sxx: Column, sxy: Column, spread_x: Column | None = None) -> Column:
    slope = F.try_divide(sxy, sxx)
    return slope if spread_x is None else F.when(spread_x, slope)


def moments_r() -> Column:
    """Pearson r of a co-moments table."""
    return pearson_r(F.col("sxx"), F.col("syy"), F.col("sxy"), F.col("spread_x"), F.col("spread_y"))


def with_fit_columns(df: DataFrame) -> DataFrame:
    """Add r, slope, intercept and r2 to a table of co-moments."""
    r = moments_r()
    slope = ols_slope(F.col("sxx"), F.col("sxy"), F.col("spread_x"))
    return (
        df.withColumn("r", r)
        .withColumn("slope", slope)
        .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
        .withColumn("r2", F.when(F.col("slope").isNotNull(), F.col("r") * F.col("r")))
    )


def pair_moments(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    names: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """One row per group and pair with the pair's co-moments.

    ``pairs`` are (x, y) column names. Output columns: the ``by`` keys, the two
    name columns, n, mean_x, mean_y, sxx, syy, sxy.

    Every task updates the states of all pairs row by row and returns one state
    per group and pair (see ``aeriscope.operators.comoments``), so the rows are
    read once and never multiplied, however many pairs there are.
    """
    by = list(by)
    states = comoments.pair_states(df, pairs, by)
    if not by:
        # One empty state per pair, so that every pair has a result row (n = 0)
        # even over no data, as a global aggregate has.
        empty = df.sparkSession.range(len(pairs)).select(
            F.col("id").cast("int").alias("pair"), F.lit(0).cast("long").alias("n"), *[F.lit(0.0).alias(s) for s in comoments.SUMS[1:]]
        )
        states = states.unionByName(empty, allowMissingColumns=True)
    xs, ys = (F.array(*[F.lit(pair[k]) for pair in pairs]) for k in (0, 1))
    found = comoments.merged_states(states, [*by, "pair"])
    return found.select(
        *[quote(b) for b in by],
        F.element_at(xs, F.col("pair") + 1).alias(names[0]),
        F.element_at(ys, F.col("pair") + 1).alias(names[1]),
        *moments_of_state(),
    )


def moments_of_state() -> list[Column]:
    """The :data:`MOMENTS` columns of a table of states; null where no row counts."""
    some = F.col("n") > 0
    return [
        F.col("n"),
        *[F.when(some, F.col(s)).alias(s) for s in comoments.SUMS[1:]],
        *[F.when(some, F.col(f"high_{s}") > F.col(f"low_{s}")).alias(f"spread_{s}") for s in "xy"],
    ]


def pair_fits(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    names: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Co-moments plus r, slope, intercept and r2 for each group and pair."""
    return with_fit_columns(pair_moments(df, pairs, by, names))


def correlation_matrix(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    names: tuple[str, str] = ("col_a", "col_b"),
    ordered: bool = True,
) -> DataFrame:
    """Pearson correlation of every pair of ``cols`` with pairwise deletion.

    With ``ordered`` (the default) there is one row per ordered pair, the
    diagonal included, and (a, b) equals (b, a); otherwise one row per
    unordered pair a before b. n counts the rows where both are non-null; r
    is null when n < 2 or a side is constant, and 1 on the diagonal
    otherwise. Only the unordered pairs are aggregated.
    """
    by = list(by)
    cols = list(cols)
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i if ordered else i + 1, len(cols))]
    m = pair_moments(df, pairs, by, names=("_a", "_b"))
    diagonal = F.col("_a") == F.col("_b")
    r = F.when(diagonal, F.when((F.col("n") >= 2) & F.col("spread_x"), F.lit(1.0))).otherwise(moments_r())
    m = m.select(*by, "_a", "_b", "n", r.alias("r"))
    if not ordered:
        return m.select(*by, F.col("_a").alias(names[0]), F.col("_b").alias(names[1]), "n", "r")
    both = F.when(
        diagonal,
        F.array(F.struct(F.col("_a").alias(names[0]), F.col("_b").alias(names[1]))),
    ).otherwise(
        F.array(
            F.struct(F.col("_a").alias(names[0]), F.col("_b").alias(names[1])),
            F.struct(F.col("_b").alias(names[0]), F.col("_a").alias(names[1])),
        )
    )
    return m.select(*by, F.inline(both), "n", "r")


def fitted_values(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row where x and y are non-null with its fitted value and residual
    on the least-squares line of y on x over those rows.

    The line is one aggregate row, attached to every row by a broadcast of
    that single row.
    """
    rows = df.filter(F.col(quote(x)).isNotNull() & F.col(quote(y)).isNotNull())
    line = with_fit_columns(pair_moments(rows, [(x, y)])).select("slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * _num(x)
    return rows.crossJoin(F.broadcast(line)).select(
        *[quote(c) for c in keep], fitted.alias("fitted"), (_num(y) - fitted).alias("residual")
    )


def confidence_band(
    df: DataFrame,
    x: str,
    y: str,
    points: int = 100,
    z: float = 1.959963984540054,
) -> DataFrame:
    """Least-squares line of y on x with a confidence band for the mean line.

    One row per grid point across the range of x: point, x, fitted, lower,
    upper. The band is ``fitted +- z s sqrt(1/n + (g - mean x)^2 / Sxx)`` with
    ``s^2 = (Syy - Sxy^2 / Sxx) / (n - 2)``, the large-sample form of the band
    that refitting on bootstrap resamples approaches. No rows when n < 3 or x
    is constant. The grid comes from one aggregate row; the data is read once.
    """
    rows = df.filter(F.col(quote(x)).isNotNull() & F.col(quote(y)).isNotNull())
    xc = _num(x)
    stats = rows.agg(
        *_moment_aggs(x, y, ""),
        F.min(xc).alias("lo"),
        F.max(xc).alias("hi"),
    ).filter((F.col("n") >= 3) & F.col("spread_x"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = stats.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z")
    ).withColumn("x", F.col("lo") + F.col("point") * step)
    slope = F.col("sxy") / F.col("sxx")
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    s2 = (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)
    half = F.lit(z) * F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(
        F.lit(1.0) / F.col("n") + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")
    )
    fitted = intercept + slope * F.col("x")
    return grid.select(
        F.col("point").cast("int").alias("point"),
        "x",
        fitted.alias("fitted"),
        (fitted - half).alias("lower"),
        (fitted + half).alias("upper"),
    )


def _poisson1(u: Column) -> Column:
    """A Poisson(1) draw from a uniform u by the inverse distribution function
    (the cumulative probabilities of 0..8; larger counts are vanishingly rare)."""
    cdf = 0.0
    term = math.exp(-1.0)
    w = F.lit(0)
    for k in range(9):
        cdf += term
        term /= k + 1
        w = w + F.when(u > F.lit(cdf), 1).otherwise(0)
    return w


def bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    points: int = 100,
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 42,
    key: Sequence[str] = (),
) -> DataFrame:
    """Least-squares line of y on x with a bootstrap confidence band.

    Each row gets a Poisson(1) weight per replicate from a hash of (seed,
    replicate, the row's ``key`` columns and x, y), so the band is the same on
    any partitioning; identical rows share weights. Each replicate's line
    comes from weighted sums (centred on the overall means); the band at
    each of ``points`` grid points across x is the (1 - level) / 2 and
    (1 + level) / 2 percentiles of the replicate lines. The work is rows times
    replicates, aggregated per partition before one small shuffle.
    """
    rows = df.filter(F.col(quote(x)).isNotNull() & F.col(quote(y)).isNotNull())
    st = rows.agg(F.count(F.lit(1)), F.avg(_num(x)), F.avg(_num(y)), F.min(_num(x)), F.max(_num(x))).first()
    n, cx, cy, lo, hi = st
    spark = df.sparkSession
    schema = "point int, x double, fitted double, lower double, upper double"
    if not n or n < 3 or lo == hi:
        return spark.createDataFrame([], schema)
    dx = (_num(x) - F.lit(cx)).alias("_dx")
    dy = (_num(y) - F.lit(cy)).alias("_dy")
    ident = [F.col(quote(k)).cast("string") for k in key] + [_num(x).cast("string"), _num(y).cast("string")]
    base = rows.select(dx, dy, F.xxhash64(F.lit(seed), *ident).alias("_h"))
    reps = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_b"))
    h = F.xxhash64(F.col("_h"), F.col("_b"))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    w = _poisson1(u)
    sums = reps.withColumn("_w", w).groupBy("_b").agg(
        F.sum("_w").alias("sw"),
        F.sum(F.col("_w") * F.col("_dx")).alias("sx"),
        F.sum(F.col("_w") * F.col("_dy")).alias("sy"),
        F.sum(F.col("_w") * F.col("_dx") * F.col("_dx")).alias("sxx"),
        F.sum(F.col("_w") * F.col("_dx") * F.col("_dy")).alias("sxy"),
    )
    slope = F.try_divide(F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw"), F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw"))
    lines = sums.filter(F.col("sw") > 0).select(
        slope.alias("_s"), ((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("_i")
    ).filter(F.col("_s").isNotNull())
    step = (hi - lo) / (points - 1)
    grid = lines.select("*", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z"))
    gx = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    curves = grid.select("point", gx.alias("x"), (F.lit(cy) + F.col("_i") + F.col("_s") * (gx - F.lit(cx))).alias("_f"))
    a = (1.0 - level) / 2.0
    band = curves.groupBy("point", "x").agg(F.percentile("_f", [a, 1.0 - a]).alias("_q"))
    line = with_fit_columns(pair_moments(rows, [(x, y)])).select("slope", "intercept")
    return band.crossJoin(F.broadcast(line)).select(
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("upper"),
    )

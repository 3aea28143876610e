"""Statistics and profiles on small rows, against NumPy/pandas brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from aeriscope.operators import distribution, profile, reshape, resample, stats
from pyspark.sql import functions as F


def test_pearson_and_line_example(spark):
    rows = [(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 1.0), (4.0, 4.0)]
    r = stats.pair_fits(spark.createDataFrame(rows, "x double, y double"), [("x", "y")]).first()
    assert r.n == 3
    assert math.isclose(r.r, 0.785714, abs_tol=1e-6)
    assert math.isclose(r.slope, 0.785714, abs_tol=1e-6)
    assert math.isclose(r.intercept, 1.571429, abs_tol=1e-6)
    assert math.isclose(r.r2, 0.617347, abs_tol=1e-6)


def test_constant_and_tiny_inputs_give_null(spark):
    rows = [(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)]
    r = stats.pair_fits(spark.createDataFrame(rows, "x double, y double"), [("x", "y")]).first()
    assert r.n == 3 and r.r is None and r.slope is None and r.r2 is None
    r = stats.pair_fits(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), [("x", "y")]).first()
    assert r.n == 1 and r.r is None
    r = stats.pair_fits(spark.createDataFrame([], "x double, y double"), [("x", "y")]).first()
    assert r.n == 0 and r.r is None


def test_correlation_matrix_pairwise_deletion(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        a = rng.gauss(0, 1)
        rows.append((a if rng.random() > 0.1 else None, 2 * a + rng.gauss(0, 1) if rng.random() > 0.2 else None,
                     rng.gauss(5, 2), 7.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in stats.correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c", "k"])
    assert len(got) == 16
    for (x, y), (n, r) in got.items():
        both = pdf[[x, y]].dropna()
        assert n == len(both)
        assert got[(y, x)] == (n, r)
        if x == "k" or y == "k":
            assert r is None
        elif x == y:
            assert r == 1.0
        else:
            assert math.isclose(r, np.corrcoef(both[x], both[y])[0, 1], rel_tol=1e-9)


def test_grouped_fits_match_per_group(spark):
    rows = [("g1", float(i), 2.0 * i + 1) for i in range(10)] + [("g2", 1.0, 3.0), ("g2", 1.0, 4.0)]
    fits = {r.g: r for r in stats.pair_fits(spark.createDataFrame(rows, "g string, x double, y double"), [("x", "y")], by=["g"]).collect()}
    assert math.isclose(fits["g1"].slope, 2.0) and math.isclose(fits["g1"].intercept, 1.0)
    assert fits["g2"].slope is None and fits["g2"].n == 2


def test_confidence_band_formula(spark):
    rng = random.Random(9)
    rows = [(float(x), 3.0 + 0.5 * x + rng.gauss(0, 1)) for x in range(30)]
    band = stats.confidence_band(spark.createDataFrame(rows, "x double, y double"), "x", "y", points=5).orderBy("point").collect()
    x = np.array([r[0] for r in rows]); y = np.array([r[1] for r in rows])
    n = len(x); sxx = ((x - x.mean()) ** 2).sum(); sxy = ((x - x.mean()) * (y - y.mean())).sum()
    syy = ((y - y.mean()) ** 2).sum(); slope = sxy / sxx; icpt = y.mean() - slope * x.mean()
    s = math.sqrt((syy - sxy * sxy / sxx) / (n - 2))
    assert [r.point for r in band] == [0, 1, 2, 3, 4]
    for r in band:
        fit = icpt + slope * r.x
        half = 1.959963984540054 * s * math.sqrt(1 / n + (r.x - x.mean()) ** 2 / sxx)
        assert math.isclose(r.fitted, fit, rel_tol=1e-9)
        assert math.isclose(r.upper - r.fitted, half, rel_tol=1e-9) and r.lower <= r.fitted <= r.upper
    assert stats.confidence_band(spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double"), "x", "y").count() == 0


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    rows = {r.statistic: r.v for r in profile.describe(df, ["v"]).collect()}
    assert rows["count"] == 4 and rows["mean"] == 2.5
    assert math.isclose(rows["std"], 1.290994, abs_tol=1e-6)
    assert (rows["25%"], rows["50%"], rows["75%"]) == (1.75, 2.5, 3.25)
    assert [r.statistic for r in profile.describe(df, ["v"]).collect()] == list(profile.DESCRIBE_STATISTICS)


def test_describe_large_integers_exactly(spark):
    base = 400000100000000000
    ids = [base + i * 7 for i in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    r = profile.describe_by_column(df, ["id"]).first()
    assert math.isclose(r["std"], float(np.std(np.array(ids) - base, ddof=1)), rel_tol=1e-12)


def test_overview_text_and_counts(spark):
    rows = [("b", 1.0), ("a", None), ("b", 3.0), ("a", 2.0), (None, 5.0), (" a", 1.0)]
    df = spark.createDataFrame(rows, "t string, x double")
    got = {r.column: r for r in profile.dataset_overview(df).collect()}
    assert got["t"].distinct == 3 and got["t"].top == "a" and got["t"].top_count == 2
    assert got["t"].non_null == 5 and got["t"].nulls == 1 and got["t"].mean is None
    assert got["x"].non_null == 5 and got["x"].top is None and got["x"].p50 == 2.0
    assert [got[c].position for c in ("t", "x")] == [0, 1]


def test_group_mean_and_value_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 9.0), ("b", None)], "k string, v double")
    means = {r.k: r.m for r in df.filter(F.col("k").isNotNull()).groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert means == {"a": 2.0, "b": None}
    vc = profile.value_counts(spark.createDataFrame([("x",), ("y",), ("x",), ("y",), ("z",), (None,)], "c string"), "c").collect()
    assert [(r["rank"], r.c, r["count"]) for r in vc] == [(1, "x", 2), (2, "y", 2), (3, "z", 1)]


def test_check_columns_and_bounds(spark):
    df = spark.createDataFrame([(None, "a", 1.0), (None, None, 3.0)], "e double, s string, v double")
    got = {r.column: (r.present, r.numeric, r.has_values) for r in profile.check_columns(df, ["e", "s", "v", "zz"]).collect()}
    assert got == {"e": (True, True, False), "s": (True, False, True), "v": (True, True, True), "zz": (False, False, False)}
    b = {r.column: (r["min"], r["max"], r["count"]) for r in profile.column_bounds(df, ["e", "v"]).collect()}
    assert b == {"e": (None, None, 0), "v": (1.0, 3.0, 2)}


def test_names_with_dots_resolve(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "`PM2.5` double, `PT08.S5(O3)` double, `Humidity_%` double, `AQI Value` double")
    cols = df.columns
    assert {r.column for r in profile.schema_info(df).collect()} == set(cols)
    assert {r.column for r in profile.describe_by_column(df).collect()} == set(cols)
    assert stats.correlation_matrix(df, cols).count() == 16
    assert set(profile.describe(df).columns) == {"statistic", *cols}


def test_histogram_bins_and_edges(spark):
    vals = [0.0, 0.1, 0.5, 0.99999, 1.0, 2.5, 3.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = distribution.equal_width_histogram(df, "v", 3).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in h] == [(0, 0.0, 1.0, 4), (1, 1.0, 2.0, 1), (2, 2.0, 3.0, 2)]
    one = distribution.equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 30).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in one] == [(0, 2.0, 2.0, 2)]


def test_histogram_auto_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 10.0, 500), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    h = distribution.histogram_auto(df, "v").orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins="auto")
    assert [r["count"] for r in h] == counts.tolist()
    assert np.allclose([r.lower for r in h], edges[:-1])


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.normal(50, 10, 300), 0)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = distribution.kde(df, "v", points=20).orderBy("point").collect()
    n = len(vals); h = vals.std(ddof=1) * n ** -0.2
    grid = np.linspace(vals.min(), vals.max(), 20)
    want = [np.exp(-0.5 * ((g - vals) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for g in grid]
    assert np.allclose([r.density for r in got], want, rtol=1e-9)
    assert distribution.kde(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v").count() == 0


def test_box_stats_example(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", None), (None, 5.0)], "k string, v double")
    r = {x.k: x for x in distribution.box_stats(df, "v", ["k"]).collect()}
    assert set(r) == {"a"}
    a = r["a"]
    assert (a.n, a.q1, a.median, a.q3, a.lower_whisker, a.upper_whisker, a.outliers) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


@pytest.mark.parametrize("skewed", [False, True])
def test_approx_quantiles_rank_error(spark, skewed):
    rng = np.random.default_rng(6)
    vals = rng.exponential(3.0, 5000) if skewed else rng.integers(0, 50, 5000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = (0.01, 0.25, 0.5, 0.75, 0.99)
    got = distribution.approx_quantiles(df, ["v"], probs).collect()
    n = len(vals)
    for r in got:
        below = int((vals < r.value).sum()); above = int((vals > r.value).sum())
        assert r.n == n and r.value in set(vals.tolist())
        assert below <= r.p * n + 0.01 * n and above <= (1 - r.p) * n + 0.01 * n


def test_resample_hourly_with_empty_hours(spark):
    import datetime as dt

    rows = [("s", dt.datetime(2024, 1, 1, 0, 10), 1.0), ("s", dt.datetime(2024, 1, 1, 0, 50), 3.0),
            ("s", dt.datetime(2024, 1, 1, 2, 0), 5.0), ("t", dt.datetime(2024, 1, 1, 5, 0), None)]
    df = spark.createDataFrame(rows, "st string, ts timestamp_ntz, v double")
    got = {(r.st, r.hour.hour): (r.readings, r.v) for r in resample.resample(df, "ts", ["v"], by=["st"], unit="hour").collect()}
    assert got == {("s", 0): (2, 2.0), ("s", 1): (0, None), ("s", 2): (1, 5.0), ("t", 5): (1, None)}


def test_resample_does_not_shuffle_empty_hours(spark):
    rows = "SELECT s, t, CAST(s AS DOUBLE) AS v FROM VALUES (1, TIMESTAMP_NTZ '2020-01-01 00:30:00'), (1, TIMESTAMP_NTZ '2023-12-31 23:30:00'), (NULL, TIMESTAMP_NTZ '2020-01-01 05:00:00') AS x(s, t)"
    hours = resample.resample(spark.sql(rows), "t", ["v"], by=["s"], unit="hour")
    assert hours.count() == 24 * (4 * 365 + 1) + 1 and hours.filter("readings > 0").count() == 3
    plan = hours._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(plan) if "explode" in line)
    above = [line for i, line in enumerate(plan[:at]) if depth(line) < min(map(depth, plan[i + 1 : at + 1]))]
    assert not [line for line in above if "Aggregate" in line or "Repartition" in line]


def test_signed_totals_and_long_form(spark):
    df = spark.createDataFrame([(1, 5), (1, -2), (1, 0), (2, -3)], "b long, o long")
    got = {r.b: (r.positive, r.negative, r.net, r.rows) for r in reshape.signed_totals(df, "b", "o").collect()}
    assert got == {1: (5, -2, 3, 3), 2: (0, -3, -3, 1)}
    wide = spark.createDataFrame([("s", 1.0, None)], "s string, a double, b double")
    assert sorted((r.metric, r.value) for r in reshape.series_long(wide, ["s"], ["a", "b"]).collect()) == [("a", 1.0), ("b", None)]

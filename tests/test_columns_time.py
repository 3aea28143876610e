"""Column selection, time sources and the bootstrap band."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aeriscope.functions.parsing import parse_timestamp_lenient
from aeriscope.operators import columns, stats, timeseries


def test_column_selection(spark):
    df = spark.createDataFrame(
        [(1, "a", 2.0, 3.0, "t", 4.0)],
        "`CO(GT)` long, name string, `PM2.5` double, Headache_Index double, Time string, Respiratory_Symptoms double",
    )
    assert columns.numeric_columns(df) == ["CO(GT)", "PM2.5", "Headache_Index", "Respiratory_Symptoms"]
    assert columns.select_numeric(df).columns == ["CO(GT)", "PM2.5", "Headache_Index", "Respiratory_Symptoms"]
    assert columns.available_columns(df, ["PM2.5", "missing", "name", "CO(GT)"]) == ["PM2.5", "CO(GT)"]
    assert columns.available_columns(df, ["name", "PM2.5"], numeric=False) == ["name", "PM2.5"]
    assert columns.first_measures(df, 2) == ["CO(GT)", "PM2.5"]
    preds, outs = columns.split_columns_by_name(columns.select_numeric(df))
    assert preds == ["CO(GT)", "PM2.5"] and outs == ["Headache_Index", "Respiratory_Symptoms"]
    assert columns.rename_key(df).columns[0] == "Date"


def test_filters_preview_scatter_group_mean(spark):
    df = spark.createDataFrame([(1, 0.5, "a"), (2, 1.0, "a"), (3, None, "b"), (4, 2.0, None), (5, 3.0, "b")], "i long, v double, k string")
    assert [r.i for r in columns.filter_range(df, "v", 1.0, 2.0).collect()] == [2, 4]
    assert [r.i for r in columns.filter_equals(df, "k", "b").collect()] == [3, 5]
    assert [r.i for r in columns.preview(df, ["i"], 2).collect()] == [1, 2]
    assert columns.scatter_points(df, "i", "v", "k").count() == 4
    means = {r.k: (r.mean_v, r.rows) for r in columns.group_mean(df, "k", "v").collect()}
    assert means == {"a": (0.75, 2), "b": (3.0, 2)}


def test_lenient_timestamps(spark):
    rows = [("2024-03-10 18:00:00",), ("2024-03-10T18:00",), ("2024/03/10",), ("3/10/2024 18:00:00",),
            ("10.03.2024",), (" 2024-03-10 ",), ("2024-02-30",), ("soon",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_timestamp_lenient("s")).collect()]
    d = dt.datetime(2024, 3, 10)
    assert got == [d.replace(hour=18), d.replace(hour=18), d, d.replace(hour=18), d, d, None, None, None]
    dayfirst = df.select(parse_timestamp_lenient("s", dayfirst=True)).collect()[3][0]
    assert dayfirst == dt.datetime(2024, 10, 3, 18)


def test_strict_parsing_fails_on_one_bad_value(spark):
    good = spark.createDataFrame([("2024-01-01",), (None,)], "d string")
    assert timeseries.parse_timestamp_strict(good, "d").collect()[0].d == dt.datetime(2024, 1, 1)
    bad = spark.createDataFrame([("2024-01-01",), ("not a date",)], "d string")
    with pytest.raises(timeseries.UnparsableTimesError):
        timeseries.parse_timestamp_strict(bad, "d")


def test_event_time_sources(spark):
    logger = spark.createDataFrame([("10/03/2004", "18.00.00", 1.0)], "Date string, Time string, v double")
    assert timeseries.resolve_event_time(logger).first().ts == dt.datetime(2004, 3, 10, 18)
    text = spark.createDataFrame([("2024-01-02 03:00:00", 1.0)], "datetime string, v double")
    assert timeseries.resolve_event_time(text).first().ts == dt.datetime(2024, 1, 2, 3)
    bare = spark.createDataFrame([(30, 1.0), (10, 2.0), (20, 3.0)], "line long, v double")
    got = {r.line: r.ts for r in timeseries.resolve_event_time(bare, order_col="line").collect()}
    assert got == {10: dt.datetime(2023, 1, 1, 0), 20: dt.datetime(2023, 1, 1, 1), 30: dt.datetime(2023, 1, 1, 2)}
    with pytest.raises(ValueError):
        timeseries.resolve_event_time(bare)


def test_align_columns(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "t long, a double")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "t long, b double")
    assert sorted((r.t, r.a, r.b) for r in timeseries.align_columns(a, b, "t").collect()) == [
        (1, 1.0, None), (2, 2.0, 5.0), (3, None, 6.0)
    ]


def test_bootstrap_band_approaches_large_sample_band(spark):
    rng = random.Random(11)
    rows = [(i, x, 2.0 + 0.7 * x + rng.gauss(0, 3)) for i, x in enumerate(rng.uniform(0, 50) for _ in range(3000))]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    boot = {r.point: r for r in stats.bootstrap_band(df, "x", "y", points=11, replicates=300, key=["id"]).collect()}
    exact = {r.point: r for r in stats.confidence_band(df, "x", "y", points=11).collect()}
    assert set(boot) == set(exact) == set(range(11))
    for p, e in exact.items():
        b = boot[p]
        assert abs(b.fitted - e.fitted) < 1e-9 * max(1.0, abs(e.fitted))
        half = e.upper - e.fitted
        assert abs((b.upper - b.lower) / 2 - half) < 0.25 * half
    again = {r.point: (r.lower, r.upper) for r in stats.bootstrap_band(df.repartition(5), "x", "y", points=11, replicates=300, key=["id"]).collect()}
    # Same weights on any partitioning; only the summation order differs.
    for p, (lo, up) in again.items():
        assert abs(lo - boot[p].lower) < 1e-9 * abs(lo) and abs(up - boot[p].upper) < 1e-9 * abs(up)


def test_regress_on_first_columns(spark):
    from aeriscope.plans.combined import regress_on_first_columns

    air = spark.createDataFrame(
        [("2024-01-01", 1.0, 10.0), ("2024-01-02", 2.0, 11.0), ("2024-01-03", 3.0, None), ("2024-01-04", 4.0, 12.0)],
        "day string, co double, NO2 double",
    )
    health = spark.createDataFrame(
        [("2024-01-01", 3.0, 1.0), ("2024-01-01", 5.0, 1.0), ("2024-01-02", 5.0, 2.0), ("2024-01-04", 9.0, 3.0)],
        "when string, cases double, NO2 double",
    )
    r = regress_on_first_columns(air, health, "NO2", "cases").first()
    # x = 10, 10, 11, 12 and y = 3, 5, 5, 9: Sxy = 6.5, Sxx = 2.75
    assert r.n == 4 and abs(r.slope - 6.5 / 2.75) < 1e-12
    bad = spark.createDataFrame([("soon", 1.0, 1.0)], "day string, co double, NO2 double")
    with pytest.raises(timeseries.UnparsableTimesError):
        regress_on_first_columns(bad, health, "co", "cases")

"""Column expressions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aeriscope.functions.labels import correlation_direction, correlation_level, correlation_strength
from aeriscope.functions.numeric import gaussian_noise, plain_decimal, round_half_even, row_mean, sentinel_to_null
from aeriscope.functions.parsing import impact_class, impact_class_order, pollutant_code, reading_time, report_day


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_reading_time_layouts(spark):
    rows = [
        ("10/03/2004", "18.00.00"),
        ("1/3/2004", "8.00.00"),
        ("10/03/2004", "18:00:00"),
        ("4/1/2024", "07:05:09"),
        ("31/02/2004", "00.00.00"),
        ("29/02/2023", "00.00.00"),
        ("29/02/2024", "23.59.59"),
        ("10/03/2024", "24.00.00"),
        ("10/03/2024", "10.60.00"),
        ("10/03/2024", "10.00.60"),
        ("10/03/2024", "10.00:00"),
        (" 10/03/2024", "10.00.00"),
        ("10/03/2024", "10.00.00 "),
        ("2024-03-10", "10.00.00"),
        ("NaN", "10.00.00"),
        ("", ""),
        (None, "10.00.00"),
        ("10/03/2024", None),
        ("10/3/24", "10.00.00"),
        ("10/03/2024", "10.5.00"),
    ]
    got = _one(spark, rows, "d string, t string", reading_time("d", "t"))
    assert got[0] == dt.datetime(2004, 3, 10, 18, 0)
    assert got[1] == dt.datetime(2004, 3, 1, 8, 0)
    assert got[2] == dt.datetime(2004, 3, 10, 18, 0)
    assert got[3] == dt.datetime(2024, 1, 4, 7, 5, 9)
    assert got[6] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert all(v is None for i, v in enumerate(got) if i not in (0, 1, 2, 3, 6)), got


def test_report_day(spark):
    rows = [("2024-02-29",), ("2024/02/16",), ("2024-02-30",), ("31.12.2024",), ("unknown",), ("",), (None,),
            (" 2024-01-01",), ("2024-1-01",), ("2024-01/05",), ("2023-02-29",)]
    got = _one(spark, rows, "s string", report_day("s"))
    assert got[0] == dt.date(2024, 2, 29)
    assert got[1] == dt.date(2024, 2, 16)
    assert got[2:] == [None] * 9


def test_plain_decimal(spark):
    rows = [("1e3",), ("2,6",), ("1d",), ("NaN",), (" 12.5 ",), ("1,234.50",), ("0x1p3",), ("-",), ("",), (None,),
            ("offline",), ("1.2e3",), ("-4.",), (".5",), ("1e999",), ("Infinity",), ("+7",), ("ERR#12",)]
    got = _one(spark, rows, "s string", plain_decimal("s"))
    assert got == [1000.0, None, None, None, 12.5, None, None, None, None, None, None, 1200.0, -4.0, 0.5,
                   None, None, 7.0, None]


def test_sentinel_and_row_mean(spark):
    got = _one(spark, [(-200.0,), (1.0,), (None,), (-200.5,)], "v double", sentinel_to_null("v"))
    assert got == [None, 1.0, None, -200.5]
    rows = [(10.0, None, 20.0), (None, None, None), (1.0, 2.0, 3.0)]
    got = _one(spark, rows, "a double, b double, c double", row_mean(["a", "b", "c"]))
    assert got == [15.0, None, 2.0]


def test_round_half_even(spark):
    got = _one(spark, [(0.575,), (0.125,), (-0.785,), (0.3349999,), (None,)], "v double", round_half_even("v", 2))
    assert got == [0.57, 0.12, -0.78, 0.33, None]


def test_gaussian_noise_is_reproducible(spark):
    df = spark.range(4000).select(F.col("id").cast("string").alias("k"))
    a = [r[0] for r in df.select(gaussian_noise(42, F.col("k"), 1)).orderBy("k").collect()]
    b = [r[0] for r in df.repartition(7).select("k", gaussian_noise(42, F.col("k"), 1).alias("e")).orderBy("k").select("e").collect()]
    assert a == b
    mean = sum(a) / len(a)
    sd = math.sqrt(sum((x - mean) ** 2 for x in a) / (len(a) - 1))
    assert abs(mean) < 0.06 and abs(sd - 1) < 0.06


def test_gaussian_noise_formula(spark):
    import hashlib

    h = hashlib.md5(b"42|2024-01-01|1").hexdigest()
    u = (int(h[:8], 16) + 0.5) / 2**32
    v = (int(h[8:16], 16) + 0.5) / 2**32
    want = math.sqrt(-2 * math.log(u)) * math.cos(2 * math.pi * v)
    got = _one(spark, [("2024-01-01",)], "d string", gaussian_noise(42, F.col("d"), 1))[0]
    assert math.isclose(got, want, rel_tol=1e-12)


def test_labels(spark):
    rows = [(0.7,), (-0.4,), (0.2,), (0.0,), (None,), (0.71,), (0.3,), (-0.19,)]
    strength = _one(spark, rows, "r double", correlation_strength("r"))
    direction = _one(spark, rows, "r double", correlation_direction("r"))
    level = _one(spark, rows, "r double", correlation_level("r"))
    assert strength[:5] == ["strong", "moderate", "weak", "very weak", None]
    assert direction[:5] == ["positive", "negative", "positive", "negative", None]
    assert level[5:7] == ["strong", "weak or none"] and level[0] == "moderate" and level[4] is None


def test_impact_classes(spark):
    rows = [("Low",), (" low",), ("VERY HIGH",), ("Moderate ",), ("2",), (None,), ("High",), ("Very  High",)]
    assert _one(spark, rows, "c string", impact_class("c")) == [
        "Low", "Low", "Very High", "Moderate", None, None, "High", None
    ]
    assert _one(spark, rows, "c string", impact_class_order("c")) == [1, None, None, None, None, None, 3, None]


def test_pollutant_code(spark):
    rows = [("pm2.5",), ("PM 2.5",), ("o3",), (None,)]
    assert _one(spark, rows, "p string", pollutant_code("p")) == ["PM2.5", "PM2.5", "O3", None]

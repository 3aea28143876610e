"""Exact quantiles equal the in-memory percentile, however the values are cut into blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeriscope.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)


def _rows(seed):
    rng = np.random.default_rng(seed)
    rows = []
    # a hot group with heavy ties, a spread group, a tiny group, a one-value group
    rows += [("hot", float(v)) for v in rng.choice([-200.0, 1.0, 2.0, 2.5], 6000, p=[0.6, 0.2, 0.1, 0.1])]
    rows += [("wide", float(v)) for v in rng.normal(0, 1e6, 3000)]
    rows += [("tiny", 5.0), ("tiny", 7.0), ("one", 3.0), ("none", None), (None, 4.0)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_quantiles_match_percentile(spark, seed):
    df = spark.createDataFrame(_rows(seed), "g string, v double")
    got = {r.g: (r.n, r.q) for r in exact_quantiles(df, F.col("v"), PROBS, by=["g"], rows_per_block=700).collect()}
    plain = df.filter("v IS NOT NULL").groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", list(PROBS)).alias("q"))
    want = {r.g: (r.n, r.q) for r in plain.collect()}
    assert set(got) == set(want) == {"hot", "wide", "tiny", "one", None}
    for g in want:
        assert got[g][0] == want[g][0]
        for a, b in zip(got[g][1], want[g][1]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (g, got[g], want[g])
    pdf = [v for k, v in _rows(seed) if k == "wide"]
    assert np.allclose(got["wide"][1], np.quantile(pdf, PROBS), rtol=1e-12)


def test_global_and_empty(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 5)], "v double")
    r = exact_quantiles(df, F.col("v"), (0.25, 0.5, 0.75)).first()
    assert r.n == 4 and r.q == [1.75, 2.5, 3.25]
    empty = exact_quantiles(df.filter(F.col("v") > 10), F.col("v"), (0.5,)).first()
    assert empty.n == 0 and empty.q == [None]


def test_midpoint_quantiles(spark):
    rng = np.random.default_rng(4)
    groups = {k: rng.normal(size=k).round(2) for k in (1, 2, 3, 10, 501)}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "g long, v double")
    got = exact_quantiles(df, F.col("v"), PROBS, by=["g"], midpoints=True, rows_per_block=40).collect()
    assert len(got) == len(groups)
    for row in got:
        assert np.allclose(row.q, np.quantile(groups[row.g], PROBS, method="hazen"))

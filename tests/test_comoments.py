"""Merged co-moment states equal moments computed in one go."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aeriscope.operators import comoments, stats


def moments(x, y):
    """n, means, Sxx, Syy and Sxy over the pairs where both are present."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    if not len(x):
        return (0, None, None, None, None, None)
    dx, dy = x - x.mean(), y - y.mean()
    return len(x), x.mean(), y.mean(), (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()


def close(a, b):
    return a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.fixture(scope="module")
def values():
    pick = np.random.default_rng(3)
    out = pick.normal([0, 1e6, 5, 7], [1, 3, 2, 0], (9000, 4))
    out[:, 2] += 2 * out[:, 0]
    out[pick.random(out.shape) < 0.1] = np.nan
    return out


@pytest.mark.parametrize("held", [comoments.HELD_STATES, 5])
def test_pair_moments_by_group(spark, values, monkeypatch, held):
    monkeypatch.setattr(comoments, "HELD_STATES", held)
    names = [None, "a", "b", "hot", "hot", "hot"]
    rows = [(names[k % 6], k % 2, *(None if math.isnan(v) else float(v) for v in row)) for k, row in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, h int, a double, b double, c double, d double").repartition(5)
    pairs = [("a", "b"), ("a", "c"), ("c", "c"), ("d", "a")]
    found = {(r.g, r.h, r.x, r.y): r for r in stats.pair_moments(df, pairs, by=["g", "h"]).collect()}
    keys = {(r[0], r[1]) for r in rows}
    assert len(found) == len(keys) * len(pairs)
    for g, h in keys:
        own = values[[r[:2] == (g, h) for r in rows]]
        for x, y in pairs:
            row = found[g, h, x, y]
            want = moments(own[:, "abcd".index(x)], own[:, "abcd".index(y)])
            assert all(map(close, tuple(row)[4:10], want)), (row, want)
            assert row.spread_x == (x != "d") and row.spread_y


def test_no_rows_and_constant_columns(spark):
    df = spark.createDataFrame([(0.1, 2.0, None)] * 1000, "a double, b double, c double")
    fits = {(r.x, r.y): r for r in stats.pair_fits(df, [("a", "b"), ("a", "c")]).collect()}
    assert fits["a", "b"].n == 1000 and fits["a", "b"].r is None and fits["a", "b"].slope is None
    assert fits["a", "c"].n == 0 and fits["a", "c"].mean_x is None
    assert [r.n for r in stats.pair_fits(df.limit(0), [("a", "b")]).collect()] == [0]


def test_states_across_a_join(spark):
    pick = np.random.default_rng(8)
    left = [(int(d), float(a), 3.0) for d, a in zip(pick.integers(0, 9, 300), pick.normal(1e4, 2, 300))] + [(77, 1.0, 1.0)]
    right = [(int(d), float(d + e)) for d, e in zip(pick.integers(3, 12, 200), pick.normal(size=200))]
    states = comoments.joined_states(
        spark.createDataFrame(left, "day long, a double, k double"), spark.createDataFrame(right, "day long, b double"), "day", ["a", "k"], ["b"]
    )
    found = {(r.x, r.y): r for r in comoments.merged_states(states, ["x", "y"]).collect()}
    joined = np.array([(a, k, b) for d, a, k in left for e, b in right if d == e])
    for at, x in enumerate("ak"):
        assert all(map(close, tuple(found[x, "b"])[2:8], moments(joined[:, at], joined[:, 2])))
    assert found["k", "b"].low_x == found["k", "b"].high_x == 3.0

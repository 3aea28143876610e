"""Ordered-series operators against brute force, at many block sizes."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.operators.series import dense_position, interpolate_linear, prior_max
from support import bytes_shuffled

BLOCKS = [1, 3, 7, 50, 1 << 20]


def _series_rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    rid = 1000
    for _ in range(n):
        rid += rng.choice([1, 1, 2, 9])
        dev = rng.choice([1, 2, 3, 4])
        r = rng.random()
        v = None if r < 0.3 else (-200.0 if r < 0.4 else float(rng.randint(0, 100)))
        rows.append((rid, dev, v, float(rng.randint(0, 1000))))
    # a long run of gaps, a device with no values at all, a one-row device
    rows += [(rid + 10 + i, 5, None, 1.0) for i in range(40)]
    rows += [(rid + 100, 6, 3.0, 2.0)]
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["rid", "dev", "v", "w"]).replace(-200.0, np.nan)
    out = {}
    for _, g in pdf.sort_values("rid").groupby("dev"):
        s = g["v"].reset_index(drop=True).astype(float).interpolate(method="linear", limit_direction="forward")
        out.update(zip(g["rid"], s))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("rows_per_block", BLOCKS)
def test_interpolation_matches_pandas(spark, seed, rows_per_block):
    rows = _series_rows(seed)
    df = spark.createDataFrame(rows, "rid long, dev long, v double, w double").select(
        "rid", "dev", sentinel_to_null("v").alias("v"), "w"
    )
    want = _expected(rows)
    got = interpolate_linear(df, ["v"], "rid", by=["dev"], rows_per_block=rows_per_block).collect()
    assert len(got) == len(rows)
    for r in got:
        e = want[r.rid]
        if isinstance(e, float) and math.isnan(e):
            assert r.v is None, r
        else:
            assert r.v is not None and math.isclose(r.v, e, rel_tol=1e-12, abs_tol=1e-12), (r, e)


def test_interpolation_edge_case(spark):
    # -200, 1, -200, -200, 4, -200 -> null, 1, 2, 3, 4, 4
    rows = [(i, 1, v) for i, v in enumerate([-200.0, 1.0, -200.0, -200.0, 4.0, -200.0])]
    df = spark.createDataFrame(rows, "rid long, dev long, v double").select("rid", "dev", sentinel_to_null("v").alias("v"))
    got = [r.v for r in interpolate_linear(df, ["v"], "rid", by=["dev"], rows_per_block=2).orderBy("rid").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_interpolation_by_position_not_time(spark):
    # 0 at 00:00, null at 01:00, 10 at 10:00 -> 5
    rows = [(1, 1, 0.0), (2, 1, None), (3, 1, 10.0)]
    df = spark.createDataFrame(rows, "rid long, dev long, v double")
    got = [r.v for r in interpolate_linear(df, ["v"], "rid", by=["dev"]).orderBy("rid").collect()]
    assert got == [0.0, 5.0, 10.0]


def test_interpolation_sorts_rows_once(spark):
    df = spark.range(20_000).selectExpr("id", "id % 2 AS dev", "if(id % 5 = 0, null, double(id)) AS v")
    out = interpolate_linear(df, ["v"], "id", by=["dev"], rows_per_block=5_000)
    assert len(out.collect()) == 20_000
    assert bytes_shuffled(out) < 20_000


@pytest.mark.parametrize("rows_per_block", BLOCKS)
def test_dense_position(spark, rows_per_block):
    rows = _series_rows(3)
    df = spark.createDataFrame(rows, "rid long, dev long, v double, w double")
    got = dense_position(df, "rid", rows_per_block=rows_per_block).collect()
    assert sorted(r.pos for r in got) == list(range(len(rows)))
    order = sorted(rows)
    assert {r.rid: r.pos for r in got} == {r[0]: i for i, r in enumerate(order)}
    per_dev = dense_position(df, "rid", by=["dev"], rows_per_block=rows_per_block, name="p").collect()
    for dev in {r[1] for r in rows}:
        ids = sorted(r[0] for r in rows if r[1] == dev)
        assert {r.rid: r.p for r in per_dev if r.dev == dev} == {rid: i for i, rid in enumerate(ids)}


@pytest.mark.parametrize("rows_per_block", BLOCKS)
def test_prior_max(spark, rows_per_block):
    rows = _series_rows(4)
    df = spark.createDataFrame(rows, "rid long, dev long, v double, w double")
    got = {r.rid: r.prior_max for r in prior_max(df, "w", "rid", by=["dev"], rows_per_block=rows_per_block).collect()}
    for rid, dev, _, _ in rows:
        earlier = [w for r2, d2, _, w in rows if d2 == dev and r2 < rid]
        assert got[rid] == (max(earlier) if earlier else None)

"""Queries whose output has no single SQL statement, checked another way."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from aeriscope.plans import  sensor


def _rank_ok(values: np.ndarray, v: float, p: float) -> bool:
    n = len(values)
    below = int((values < v).sum())
    above = int((values > v).sum())
    return v in set(values.tolist()) and below <= p * n + 0.01 * n and above <= (1 - p) * n + 0.01 * n


def test_approx_quantiles_sensor_rank_error(spark, sf001):
    clean = sensor.clean_sensor_readings(spark, sf001)
    got = sensor.approx_quantiles_sensor(spark, sf001).collect()
    assert {(r.column, r.p) for r in got} == {(m, p) for m in sensor.MEASURES for p in (0.01, 0.25, 0.5, 0.75, 0.99)}
    for m in sensor.MEASURES:
        vals = np.array([r[0] for r in clean.select(m).filter(F.col(m).isNotNull()).collect()])
        for r in (x for x in got if x.column == m):
            assert r.n == len(vals) and _rank_ok(vals, r.value, r.p), (m, r)


def test_approx_box_by_station_rank_error(spark, sf001):
    clean = sensor.clean_sensor_readings(spark, sf001).select("station_id", "co_gt").filter(F.col("co_gt").isNotNull())
    by_station: dict[str, list[float]] = {}
    for r in clean.collect():
        by_station.setdefault(r.station_id, []).append(r.co_gt)
    got = sensor.approx_box_by_station(spark, sf001).collect()
    assert {r.station_id for r in got} == set(by_station)
    for r in got:
        vals = np.array(by_station[r.station_id])
        assert r.n == len(vals) and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, v, p), (r, p)

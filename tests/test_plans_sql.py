"""Each plan equals the DuckDB statement of what it returns, on the test tables."""

from __future__ import annotations

import os

import pytest

from aeriscope.plans import  sensor, stations


def test_cleaning_does_not_depend_on_block_size(spark, sf0001):
    raw = sensor.sensor_rows(spark, sf0001)
    a = sorted(tuple(r) for r in sensor.clean(raw).collect())
    b = sorted(tuple(r) for r in sensor.clean(raw, rows_per_block=97).collect())
    c = sorted(tuple(r) for r in sensor.clean(raw.repartition(13), rows_per_block=5).collect())
    assert a == b == c

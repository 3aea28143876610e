"""Property tests: interpolation and hourly means against pandas on generated series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aeriscope.operators.resample import resample
from aeriscope.operators.series import interpolate_linear

values = st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float))
series = st.lists(st.tuples(st.integers(min_value=1, max_value=3), values), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, block=st.sampled_from([1, 2, 5, 1000]))
def test_interpolation_equals_pandas(spark, rows, block):
    data = [(i * 3 + 1, dev, v) for i, (dev, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid long, dev long, v double")
    got = {r.rid: r.v for r in interpolate_linear(df, ["v"], "rid", by=["dev"], rows_per_block=block).collect()}
    pdf = pd.DataFrame(data, columns=["rid", "dev", "v"]).astype({"v": float})
    for _, g in pdf.sort_values("rid").groupby("dev"):
        want = g["v"].reset_index(drop=True).interpolate(method="linear", limit_direction="forward")
        for rid, w in zip(g["rid"], want):
            if math.isnan(w):
                assert got[rid] is None
            else:
                assert got[rid] is not None and abs(got[rid] - w) < 1e-9


minutes = st.lists(st.tuples(st.integers(min_value=0, max_value=5 * 60 - 1), values), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=minutes)
def test_hourly_means_equal_pandas(spark, rows):
    start = dt.datetime(2024, 3, 1)
    data = [(start + dt.timedelta(minutes=m), v) for m, v in rows]
    df = spark.createDataFrame(data, "ts timestamp_ntz, v double")
    got = {r.hour: (r.readings, r.v) for r in resample(df, "ts", ["v"], unit="hour").collect()}
    pdf = pd.DataFrame(data, columns=["ts", "v"]).astype({"v": float}).set_index("ts")
    means = pdf["v"].resample("h").mean()
    counts = pdf["v"].resample("h").size()
    assert set(got) == {t.to_pydatetime() for t in means.index}
    for t, m in means.items():
        n, v = got[t.to_pydatetime()]
        assert n == counts[t]
        assert (v is None and np.isnan(m)) or (v is not None and abs(v - m) < 1e-9)

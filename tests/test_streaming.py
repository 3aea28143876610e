"""Incremental and streaming jobs equal one batch computation over all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aeriscope.storage import new_table_path
from aeriscope.streaming.incremental import StationMeans, station_means_batch
from aeriscope.streaming.ingest import MEASURES, SensorAppend
from aeriscope.streaming.outages import OutageAlerts

SCHEMA = (
    "reading_id long, device_id long, station_id string, date_text string, time_text string, co_gt double, "
    "c6h6_gt double, nox_gt double, no2_gt double, pt08_s5_o3 double, temp_c double, rh double, received_at timestamp_ntz"
)
MEANS = ["co_gt", "nox_gt", "no2_gt", "temp_c"]


def _logger_rows(n=400, seed=7):
    """Made-up logger lines: failure codes, bad times, re-sent copies, late arrivals."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    rows = []
    rid = 0
    for i in range(n):
        rid += 1
        dev = rng.choice([1, 2, 3])
        t = start + dt.timedelta(hours=rng.randint(0, 24 * 6))
        date_text = f"{t.day}/{t.month}/{t.year}" if rng.random() > 0.05 else "31/02/2024"
        time_text = f"{t.hour:02d}.00.00" if rng.random() > 0.5 else f"{t.hour}:00:00"
        vals = [rng.choice([-200.0, None, round(rng.uniform(0, 50), 1)]) for _ in range(7)]
        delay = rng.choice([600, 3000, 90000, 200000])
        rows.append([rid, dev, f"S{dev % 2}", date_text, time_text, *vals, t + dt.timedelta(seconds=delay)])
        if rng.random() < 0.1:
            rid += 1
            copy = list(rows[-1])
            copy[0] = rid
            copy[-1] = copy[-1] + dt.timedelta(hours=5)
            rows.append(copy)
    return [tuple(r) for r in rows]


def _as_dict(df, key):
    return {tuple(r[k] for k in key): tuple(r[m] for m in ["readings", *MEANS]) for r in df.collect()}


def _close(a, b):
    if a.keys() != b.keys():
        return False
    for k in a:
        for x, y in zip(a[k], b[k]):
            if (x is None) != (y is None) or (x is not None and abs(x - y) > 1e-9 * max(1.0, abs(x))):
                return False
    return True


@pytest.mark.parametrize("grain,late", [("day", None), ("hour", 48 * 3600)])
def test_incremental_means_equal_batch(spark, grain, late):
    df = spark.createDataFrame(_logger_rows(), SCHEMA)
    want = _as_dict(station_means_batch(df, MEANS, grain, late), ["station_id", grain])
    parts = [df.filter(F.pmod(F.col("reading_id"), F.lit(4)) == i) for i in range(4)]
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 1]):
        engine = StationMeans(spark, new_table_path(spark, "means"), MEANS, grain=grain, late_after_seconds=late)
        for batch_id, i in enumerate(order):
            engine.process_batch(parts[i], batch_id)
        engine.process_batch(parts[order[-1]], len(order) - 1)
        assert _close(_as_dict(engine.means(), ["station_id", grain]), want)
    if late is not None:
        assert engine.late_rows().count() > 0


def test_new_checkpoint_over_old_state(spark):
    """Batch ids that start at 0 again still update the stored means."""
    df = spark.createDataFrame(_logger_rows(), SCHEMA)
    engine = StationMeans(spark, new_table_path(spark, "means"), MEANS)
    for batch_id, i in ((0, 0), (1, 1), (0, 2), (0, 3)):
        engine.process_batch(df.filter(F.pmod(F.col("reading_id"), F.lit(4)) == i), batch_id)
    assert _close(_as_dict(engine.means(), ["station_id", "day"]), _as_dict(station_means_batch(df, MEANS), ["station_id", "day"]))


def test_outage_alerts_across_restarts(spark):
    """Made-up readings of one logger: the alert rises at the third failure in a row."""
    start = dt.datetime(2024, 3, 1)

    def line(reading_id, hour, value, received):
        t = start + dt.timedelta(hours=hour)
        return (reading_id, 1, "S", f"{t.day}/3/2024", f"{t.hour}.00.00", *[value] * 7, start + dt.timedelta(hours=received))

    failed = -200.0
    batches = [
        [line(1, 0, 5.0, 0), line(2, 1, failed, 1), line(3, 2, None, 2)],
        # A late reading with values doesn't end the outage, nor does a re-sent one extend it.
        [line(4, 0, 5.0, 3), line(5, 2, failed, 4), line(6, 5, float("nan"), 5)],
        [line(7, 6, failed, 6)],
        [line(8, 7, 1.0, 7), line(9, 8, failed, 8)],
    ]
    landing, root = new_table_path(spark, "landing"), new_table_path(spark, "outages")
    schema = spark.createDataFrame([], SCHEMA).schema
    seen = []
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{landing}/b{k}")
        job = OutageAlerts(spark, f"{landing}/*", schema, MEASURES, f"{root}/log", f"{root}/checkpoint", limit=3)
        job.run_available()
        seen.append([tuple(r) for r in job.alerts().collect()])
    hour = lambda h: start + dt.timedelta(hours=h)
    alert = (2, 1, "S", hour(1), hour(5))
    assert seen == [[], [(*alert, 3, None)], [(*alert, 4, None)], [(*alert, 4, hour(7))]]


def test_sensor_append_survives_restarts(spark):
    rows = _logger_rows(200, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    landing = new_table_path(spark, "landing")
    root = new_table_path(spark, "append")
    job = SensorAppend(spark, f"{landing}/*", df.schema, f"{root}/t", f"{root}/q", f"{root}/c")
    halves = [df.filter(F.col("reading_id") <= 100), df.filter(F.col("reading_id") > 100)]
    halves[0].coalesce(1).write.parquet(f"{landing}/b0")
    job.run_available()
    halves[1].coalesce(1).write.parquet(f"{landing}/b1")
    job.run_available()
    job.run_available()
    table = job.table()
    quarantine = job.quarantine()
    assert table.count() + quarantine.count() == len(rows)
    ids = [r.reading_id for r in table.select("reading_id").collect()] + [
        r.reading_id for r in quarantine.select("reading_id").collect()
    ]
    assert sorted(ids) == sorted(r[0] for r in rows)
    assert table.filter(F.col("co_gt") == -200).count() == 0

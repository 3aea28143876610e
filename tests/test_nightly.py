"""The nightly run on small made-up tables: every row is accounted for, once."""

from __future__ import annotations

import datetime as dt

from aeriscope.plans import nightly
from worked import reading, write_tables


def _tables(spark, folder):
    met = {"building_id": 1, "meter_time": dt.datetime(2024, 1, 1, 5)}
    city = {"country": "Veloria", "city": "Ost", "measured_on": dt.date(2024, 1, 1)}
    health = lambda day, **more: {"record_id": 1, "updated_at": dt.datetime(2024, 2, day), **more}
    good = {"report_date": "2024-01-01", "health_impact_class": " low"}
    return write_tables(
        spark,
        folder,
        sensor_readings=[reading(1, 7, 1, 5, co_gt=-200.0), reading(2, 7, 1, 5, co_gt=-200.0), {**reading(3, 7, 1, 6), "time_text": "24.00.00"}],
        energy_readings=[{**met, "energy_consumption_kwh": " 12.5 "}] * 3 + [{**met, "energy_consumption_kwh": "12,5"}] * 2,
        health_records=[health(1, **good), health(3, **good), health(2, report_date="unknown"), {**health(1, **good), "record_id": 2, "health_impact_class": "2"}],
        city_air=[{**city, "pm2_5": "1"}, {**city, "pm2_5": "2"}, {**city, "pm2_5": None}, {**city, "pm2_5": None}],
        pollutant_measurements=[],
    )


def test_every_row_is_in_one_group(spark, tmp_path):
    base = _tables(spark, tmp_path / "raw")
    found = nightly.clean_tables(spark, base, str(tmp_path / "clean")).collect()
    assert {tuple(r)[:5] for r in found} == {
        ("sensor_readings", 3, 1, 1, 1),
        ("energy_readings", 5, 3, 1, 1),
        ("health_records", 4, 2, 1, 1),
        ("city_air", 4, 1, 1, 2),
        ("pollutant_measurements", 0, 0, 0, 0),
    }
    folder = {r.table_name: r.folder for r in found}
    sensor = spark.read.parquet(folder["sensor_readings"]).filter("status = 'accepted'").first()
    assert (sensor.reading_id, sensor.ts, sensor.co_gt, sensor.copies) == (1, dt.datetime(2024, 1, 1, 5), None, 2)
    bad = spark.read.parquet(folder["health_records"]).filter("status = 'quarantined'").first()
    assert (bad.record_id, bad.reason) == (2, "bad_class")
    # Running again finds the same tables and writes none.
    assert {tuple(r) for r in nightly.clean_tables(spark, base, str(tmp_path / "clean")).collect()} == {tuple(r) for r in found}

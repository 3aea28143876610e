"""Plans on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from aeriscope.operators.timeseries import UnparsableTimesError, merge_exports
from aeriscope.plans import combined, energy, models, places, records, reports, sensor, stations
from worked import reading, write_tables

D = dt.date
T = dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exports_choose_their_own_time(spark):
    dated = spark.createDataFrame([(1, "4/1/2024", "7.00.00", "x"), (2, "31/02/2024", "7.00.00", "x")], "id long, date_text string, time_text string, datetime string")
    texts = spark.createDataFrame([(3, "2024-01-05 10:00:00"), (4, "error")], "id long, timestamp string")
    bare = spark.createDataFrame([(900,), (70,), (8,)], "id long")
    found = merge_exports([dated, texts, bare], "id", ["id"])
    assert {tuple(r) for r in found.collect()} == {
        (1, "date_time", T(2024, 1, 4, 7)),
        (3, "timestamp", T(2024, 1, 5, 10)),
        (8, "generated", T(2023, 1, 1, 0)),
        (70, "generated", T(2023, 1, 1, 1)),
        (900, "generated", T(2023, 1, 1, 2)),
    }


def test_dated_files_fit_over_all_pairs(spark):
    air = spark.createDataFrame([("2024-01-01", 1.0, 5.0), ("2024-01-01", 3.0, 5.0), ("2024-01-02", 5.0, 5.0), ("2024-01-03", None, 5.0)], "d string, a double, k double")
    health = spark.createDataFrame([("2024/01/01", 2.0), ("2024/01/02", 6.0), ("2024/01/02", 8.0), ("2024/01/09", 1.0)], "day string, y double")
    found = {r.x: r for r in combined.fit_dated_files({"air": air, "health": health}).collect()}
    # Pairs of a and y: (1, 2), (3, 2), (5, 6), (5, 8); means 3.5 and 4.5, Sxx = 11, Sxy = 15, Syy = 27.
    assert found["a"].n == 4 and math.isclose(found["a"].slope, 15 / 11) and math.isclose(found["a"].r2, 15 * 15 / 11 / 27)
    assert math.isclose(found["a"].intercept, 4.5 - 3.5 * 15 / 11)
    assert tuple(found["k"])[2:] == (4, None, None, None)
    with pytest.raises(UnparsableTimesError, match="health file"):
        combined.fit_dated_files({"air file": air, "health file": spark.createDataFrame([("soon", 1.0)], "day string, y double")})


def test_air_sources_side_by_side(spark, tmp_path):
    wide = {"country": "Veloria ", "city": "Ost", "measured_on": D(2024, 1, 1), "pm2_5": "10", "co": -1.0}
    measured = {"country": "veloria", "city": " OST", "measured_at": T(2024, 1, 1, 23)}
    base = write_tables(
        spark,
        tmp_path,
        city_air=[wide, wide | {"country": "VELORIA"}, wide | {"pm2_5": "20"}, wide | {"city": None}, wide | {"pm2_5": "n/a", "o3": 3.0}],
        pollutant_measurements=[
            measured | {"measurement_id": 1, "pollutant": "pm 2.5", "value_text": " 12 "},
            measured | {"measurement_id": 2, "pollutant": "SO2", "value_text": "4"},
            measured | {"measurement_id": 3, "pollutant": "SO2", "value_text": "-999"},
            measured | {"measurement_id": 4, "pollutant": "NH3", "value_text": "4"},
        ],
    )
    place = ("veloria", "ost", D(2024, 1, 1))
    assert rows(places.reconcile_air_sources(spark, base)) == [(*place, "O3", 1, 3.0, 0, None), (*place, "PM2.5", 2, 15.0, 1, 12.0), (*place, "SO2", 0, None, 1, 4.0)]


def test_completeness_counts_silent_days(spark, tmp_path):
    base = write_tables(
        spark, tmp_path, sensor_readings=[reading(1, 1, 1, 0), reading(2, 1, 1, 1), reading(3, 1, 1, 1), reading(4, 1, 4, 0), reading(5, 2, 2, 5), reading(6, 3, 9, 5, "R")]
    )
    day = lambda d, devices, n, s="S": (s, D(2024, 1, d), devices, 24 * devices, n, n / (24 * devices))
    assert rows(stations.station_daily_completeness(spark, base)) == [day(9, 1, 1, "R"), day(1, 1, 2), day(2, 2, 1), day(3, 1, 0), day(4, 1, 1)]


def test_episodes_cross_midnight_and_end_at_gaps(spark, tmp_path):
    values = {(1, 22): 250.0, (1, 23): 210.0, (2, 0): 300.0, (2, 1): -200.0, (2, 2): 220.0, (2, 3): 200.0, (2, 4): 150.0}
    found = [reading(k, 1, d, h, no2_gt=v) for k, ((d, h), v) in enumerate(values.items())]
    base = write_tables(spark, tmp_path, sensor_readings=[*found, found[0] | {"reading_id": 99}, reading(50, 2, 2, 4, no2_gt=260.0)])
    first, second, third = rows(stations.pollution_episodes(spark, base))
    assert first[:5] == ("S", T(2024, 1, 1, 22), T(2024, 1, 2, 0), 3, 300.0) and math.isclose(first[5], 760 / 3)
    assert second == ("S", T(2024, 1, 2, 2), T(2024, 1, 2, 2), 1, 220.0, 220.0)
    assert third == ("S", T(2024, 1, 2, 4), T(2024, 1, 2, 4), 1, 205.0, 205.0)


def record(record_id, day, cases, updated=20, **more):
    return {"record_id": record_id, "report_date": f"2024-01-{day:02d}", "respiratory_cases": cases, "station_id": "S", "updated_at": T(2024, 1, updated), **more}


def test_cases_follow_benzene(spark, tmp_path):
    base = write_tables(
        spark,
        tmp_path,
        sensor_readings=[reading(1, 1, 1, 0, c6h6_gt=1.0), reading(2, 1, 2, 0, c6h6_gt=2.0), reading(3, 1, 3, 0, c6h6_gt=4.0)],
        health_records=[record(1, 2, 10), record(2, 3, 20), record(3, 3, 20), record(4, 4, 40), record(5, 3, None)],
    )
    found = {r.lag_days: r for r in stations.benzene_case_lags(spark, base).collect()}
    assert len(found) == 15 and [found[k].n for k in range(5)] == [3, 4, 3, 1, 0] and found[9].stations == 0
    assert math.isclose(found[1].r, 1.0) and math.isclose(found[1].slope, 10.0) and found[3].r is None


def test_reports_grow_and_are_corrected(spark, tmp_path):
    sent = [record(1, 5, 3, 6), record(1, 5, 3, 6), record(2, 5, 4, 6), record(1, 5, 5, 8), record(2, 7, 4, 9), record(3, 5, None, 9)]
    base = write_tables(spark, tmp_path, health_records=sent)
    day = lambda d: D(2024, 1, d)
    assert rows(records.case_reporting_triangle(spark, base)) == [
        (day(5), day(6), 1, 2, 7, 5),
        (day(5), day(8), 3, 2, 9, 5),
        (day(5), day(9), 4, 2, 5, 5),
        (day(7), day(9), 2, 1, 4, 4),
    ]


def test_class_against_score(spark, tmp_path):
    cases = [(24.9, " low"), (25.0, "Low"), (100.0, "very high"), (101.0, "High"), (60.0, "3"), (None, "Low")]
    sent = [record(k, 1, 1, health_impact_score=s, health_impact_class=c) for k, (s, c) in enumerate(cases)]
    found = [tuple(r)[2:] for r in records.health_class_consistency(spark, write_tables(spark, tmp_path, health_records=sent)).orderBy("record_id").collect()]
    assert found == [("Low", "Low", True), ("Low", "Moderate", False), ("Very High", "Very High", True), ("High", None, None), (None, "High", None), ("Low", None, None)]


def meter(building, hour, kwh, **more):
    return {"building_id": building, "meter_time": T(2024, 1, 1, hour), "building_type": "Shop", "energy_consumption_kwh": kwh, **more}


def test_ventilation_weighs_hours_equally(spark, tmp_path):
    base = write_tables(
        spark,
        tmp_path,
        sensor_readings=[reading(1, 1, 1, 0, co_gt=1.0, nox_gt=5.0), reading(2, 2, 1, 0, co_gt=3.0, nox_gt=5.0), reading(3, 1, 1, 1, co_gt=4.0, nox_gt=5.0)],
        stations=[{"station_id": "S", "building_id": 7, "setting": "indoor", "country": "A", "city": "b"}],
        buildings=[{"building_id": 7, "ventilation_system": " Hybrid", "country": "A", "city": "b"}],
        energy_readings=[meter(7, 0, "10"), meter(7, 0, "10"), meter(7, 0, "20"), meter(7, 1, "5"), meter(7, 2, "1"), meter(8, 0, "9")],
        city_air=[{"country": "a", "city": "B ", "measured_on": D(2024, 1, 9), "pm2_5": "6"}],
        health_records=[record(1, 31, 4), record(2, 1, 5), record(3, 1, None)],
    )
    (found,) = places.ventilation_energy_air(spark, base).collect()
    assert tuple(found)[:6] == ("hybrid", 1, 2, 10.0, 3.0, 5.0) and math.isclose(found.r_kwh_co, -1.0) and found.r_kwh_nox is None
    assert rows(places.city_month_overview(spark, base)) == [("a", "b", D(2024, 1, 1), 8 / 3, 6.0, 9.0, 9)]


def test_energy_points_and_expectations(spark, tmp_path):
    # kWh = 2 * temperature + occupancy, but for building 2, which uses 6 more; humidity never changes.
    at = lambda t, o: {"temperature_c": float(t), "humidity_pct": 50.0, "occupancy_count": o}
    sent = [meter(b, h, str(2 * t + o + extra), **at(t, o)) for b, extra in ((1, 0), (2, 6)) for h, (t, o) in enumerate([(10, 1), (20, 1), (10, 9), (20, 9)])]
    sent += [sent[0], meter(1, 5, "junk", **at(1, 1)), meter(1, 6, "9", temperature_c=1.0)]
    kinds = [{"building_id": b, "building_type": "Shop", "country": "A", "city": "b"} for b in (1, 2)]
    base = write_tables(spark, tmp_path, energy_readings=sent, buildings=kinds)
    points = {tuple(r)[:4]: r.points for r in energy.energy_scatter_points(spark, base).collect()}
    assert points["temperature_c", "Shop", 10.0, 21.0] == 2 and points["occupancy_count", "Shop", 1.0, 27.0] == 1 and sum(points.values()) == 28
    one, two = models.energy_vs_expected(spark, base).orderBy("building_id").collect()
    assert one.readings == two.readings == 4 and math.isclose(one.expected_kwh, 38) and math.isclose(one.ratio, 35 / 38) and math.isclose(two.ratio, 41 / 38)


def test_forecast_learns_only_from_the_past(spark, tmp_path):
    sent = [record(k, 1 + k % 9, 2 * k, aqi=float(k), no2=None if k % 5 else 3.0) for k in range(40)]
    later = [record(100, 15, 999, aqi=11.0, no2=3.0), record(101, 16, 0, aqi=11.0, no2=3.0), record(102, 16, 0, aqi=-90.0), record(103, 16, 0)]
    base = write_tables(spark, tmp_path, health_records=sent + later)
    found = [r.predicted_cases for r in models.respiratory_risk_forecast(spark, base, "2024-01-12").orderBy("record_id").collect()]
    assert found[0] == found[1] and math.isclose(found[0], 22.0) and found[2] == 0.0 and math.isfinite(found[3])
    assert models.respiratory_risk_forecast(spark, base, "2023-01-01").count() == 0


def test_co_estimates_ignore_the_devices_own_values(spark, tmp_path):
    def estimates(first_co):
        sent = [
            reading(100 * d + h, d, 1 + h // 24, h % 24, co_gt=first_co if d == 0 else 0.5 * h, nox_gt=float(h), rh=None if h % 3 else 40.0)
            for d in range(20)
            for h in range(30)
        ]
        sent.append(reading(9999, 3, 9, 1, co_gt=4.0, nox_gt=-200.0))
        return {r.reading_id: r.co_estimate for r in models.co_from_other_measures(spark, write_tables(spark, tmp_path, sensor_readings=sent)).collect()}

    one, other = estimates(-200.0), estimates(77.0)
    assert len(one) == 601 and one[9999] is None and math.isclose(one[510], 5.0, rel_tol=1e-6)
    assert all(math.isclose(one[k], other[k], rel_tol=1e-12) for k in range(30))
    assert any(not math.isclose(one[k], other[k], rel_tol=1e-6) for k in one if one[k])


def test_silent_days_of_a_logger(spark, tmp_path):
    base = write_tables(spark, tmp_path, sensor_readings=[reading(1, 7, 1, 5), reading(2, 7, 1, 6), reading(3, 7, 4, 6), reading(4, 8, 2, 0)])
    assert rows(sensor.device_hourly_coverage(spark, base)) == [
        (7, D(2024, 1, 1), 2, 2, 2 / 24), (7, D(2024, 1, 2), 0, 0, 0.0), (7, D(2024, 1, 3), 0, 0, 0.0), (7, D(2024, 1, 4), 1, 1, 1 / 24),
        (8, D(2024, 1, 2), 1, 1, 1 / 24),
    ]


def test_report_lines_follow_their_columns(spark):
    part = spark.createDataFrame([(10, None), (2, "b")], "rank int, name string")
    assert [tuple(r) for r in reports.report_table({"top": part}).orderBy("line").collect()] == [
        ("top", 1, '{"rank":2,"name":"b"}'), ("top", 2, '{"rank":10,"name":null}')
    ]

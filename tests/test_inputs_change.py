"""Written tables follow their inputs, and text numbers end where they end."""

from __future__ import annotations

from aeriscope.functions.numeric import plain_decimal
from aeriscope.plans import energy, sensor


def test_cleaned_series_sees_appended_rows(spark, sf0001, tmp_path):
    path = str(tmp_path / "sensor_readings.parquet")
    rows = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    rows.filter("device_id % 2 = 0").write.parquet(path)
    before = sensor.clean_sensor_readings(spark, str(tmp_path)).count()
    rows.filter("device_id % 2 = 1").write.mode("append").parquet(path)
    assert 0 < before < sensor.clean_sensor_readings(spark, str(tmp_path)).count()


def test_number_with_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",)], "t string").select(plain_decimal("t").alias("v"))
    assert [r["v"] for r in rows.collect()] == [12.5, None]


def test_repeated_meter_rows_count_once(spark, tmp_path):
    meter = spark.createDataFrame([(1, "10", 1), (1, "10", 1), (1, "5", 2)], "building_id long, energy_consumption_kwh string, h int")
    meter.write.parquet(str(tmp_path / "energy_readings.parquet"))
    spark.createDataFrame([(1, "Office", 3.0)], "building_id long, building_type string, floor_area_m2 double").write.parquet(
        str(tmp_path / "buildings.parquet")
    )
    row = energy.energy_intensity_by_type(spark, str(tmp_path)).first()
    assert (row["rows"], row["total_kwh"], row["mean_kwh_per_m2"]) == (2, 15.0, 5.0)

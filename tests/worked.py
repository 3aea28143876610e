"""Small made-up tables for tests whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from aeriscope.plans.health import HEALTH_SCHEMA
from aeriscope.plans.sensor import SENSOR_SCHEMA

COLUMNS = {
    "sensor_readings": SENSOR_SCHEMA,
    "health_records": HEALTH_SCHEMA,
    "stations": (("station_id", "string"), ("setting", "string"), ("building_id", "bigint"), ("country", "string"), ("city", "string")),
    "buildings": (("building_id", "bigint"), ("building_type", "string"), ("ventilation_system", "string"), ("country", "string"), ("city", "string")),
    "energy_readings": (
        ("building_id", "bigint"), ("meter_time", "timestamp_ntz"), ("building_type", "string"), ("energy_consumption_kwh", "string"),
        ("temperature_c", "double"), ("humidity_pct", "double"), ("occupancy_count", "bigint"),
    ),
    "city_air": (
        ("country", "string"), ("city", "string"), ("measured_on", "date"), ("pm2_5", "string"),
        *((c, "double") for c in ("pm10", "o3", "no2", "so2", "co", "aqi_value")),
    ),
    "pollutant_measurements": (
        ("measurement_id", "bigint"), ("country", "string"), ("city", "string"), ("pollutant", "string"), ("value_text", "string"),
        ("measured_at", "timestamp_ntz"),
    ),
}


def write_tables(spark, folder, **tables) -> str:
    """Write each table from rows given as dicts; columns left out are null."""
    for name, rows in tables.items():
        columns = COLUMNS[name]
        schema = ", ".join(f"{c} {t}" for c, t in columns)
        data = [tuple(row.get(c) for c, _ in columns) for row in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def reading(reading_id, device, day, hour, station="S", **values):
    """A logger row of the given day of January 2024, received within the hour."""
    return {
        "reading_id": reading_id, "device_id": device, "station_id": station, "date_text": f"{day:02d}/01/2024", "time_text": f"{hour:02d}.00.00",
        "received_at": dt.datetime(2024, 1, day, hour, 30), **values,
    }

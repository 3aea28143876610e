"""What happens at each station over time: completeness of its readings, episodes
of high pollution, and respiratory cases after days with much benzene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.functions.parsing import report_day
from aeriscope.operators import comoments, stats
from aeriscope.operators.resample import hour_start, resample
from aeriscope.plans import sql as S
from aeriscope.plans.health import current_health_records, health_rows
from aeriscope.plans.sensor import DEDUPE_SENSOR_READINGS_SQL, clean_sensor_readings, dedupe_sensor_readings, with_reading_time

READINGS_PER_DAY = 24
#: Hourly means above this many µg/m³ of NO2 are high; the margin absorbs rounding.
NO2_LIMIT = 200
MARGIN = 1e-6
MAX_LAG = 14


def distinct_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a reading time, re-sent copies left out."""
    return with_reading_time(dedupe_sensor_readings(spark, base)).filter("ts IS NOT NULL")


def station_daily_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per station and day: active devices, readings expected from them and received.

    A device is active at a station from its first to its last reading there. Its
    first day adds one to the station's devices and the day after its last takes
    one off; a running sum over these changes gives the devices of every day.
    """
    daily = distinct_readings(spark, base).groupBy("station_id", "device_id", F.to_date("ts").alias("day")).agg(F.count("ts").alias("n"))
    spans = daily.groupBy("station_id", "device_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("change"))
    changes = spans.select("station_id", F.inline(F.array(change(F.col("first"), 1), change(F.date_add("last", 1), -1))))
    changes = changes.groupBy("station_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    stretches = changes.select(
        "station_id",
        "day",
        F.lead("day").over(by_day).alias("next"),
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("devices"),
    ).filter("devices > 0")
    days = stretches.select("station_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "devices")
    received = daily.groupBy("station_id", "day").agg(F.sum("n").alias("received"))
    found = days.join(received, ["station_id", "day"], "left").fillna(0, "received")
    found = found.withColumn("expected", READINGS_PER_DAY * F.col("devices"))
    return found.select("station_id", "day", "devices", "expected", "received", (F.col("received") / F.col("expected")).alias("completeness"))


_READINGS_SQL = f"(SELECT * FROM (SELECT *, {S.READING_TIME_SQL} AS ts FROM ({DEDUPE_SENSOR_READINGS_SQL})) WHERE ts IS NOT NULL)"
STATION_DAILY_COMPLETENESS_SQL = f"""
WITH r AS (SELECT station_id, device_id, CAST(ts AS DATE) AS day FROM {_READINGS_SQL}),
a AS (SELECT station_id, device_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY 1, 2),
d AS (SELECT station_id, day, count(*) AS devices FROM a GROUP BY 1, 2),
n AS (SELECT station_id, day, count(*) AS received FROM r GROUP BY 1, 2)
SELECT station_id, day, devices, {READINGS_PER_DAY} * devices AS expected, coalesce(received, 0) AS received,
       coalesce(received, 0) / ({READINGS_PER_DAY} * devices) AS completeness
FROM d LEFT JOIN n USING (station_id, day)
"""


def pollution_episodes(spark: SparkSession, base: str, limit: float = NO2_LIMIT) -> DataFrame:
    """Runs of consecutive hours in which a station's mean NO2 is above ``limit``.

    Hours of a run share the difference between the hour and its number among
    the station's high hours. Hours without a measured value end a run.
    """
    measured = distinct_readings(spark, base).select("station_id", hour_start("ts").alias("hour"), sentinel_to_null("no2_gt").alias("no2"))
    hourly = measured.filter("no2 IS NOT NULL AND NOT isnan(no2)").groupBy("station_id", "hour").agg(F.avg("no2").alias("no2"))
    high = hourly.filter(F.col("no2") > limit + MARGIN)
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("hour"))
    runs = high.withColumn("run", F.timestamp_add("HOUR", -number, F.col("hour")))
    return runs.groupBy("station_id", "run").agg(
        F.min("hour").alias("start_hour"),
        F.max("hour").alias("end_hour"),
        F.count("hour").alias("hours"),
        F.max("no2").alias("peak_no2"),
        F.avg("no2").alias("mean_no2"),
    ).drop("run")


POLLUTION_EPISODES_SQL = f"""
WITH h AS (SELECT station_id, date_trunc('hour', ts) AS hour, avg(no2_gt) AS no2 FROM {_READINGS_SQL}
           WHERE no2_gt <> -200 AND NOT isnan(no2_gt) GROUP BY 1, 2 HAVING avg(no2_gt) > {NO2_LIMIT + MARGIN}),
s AS (SELECT *, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS fresh FROM h),
e AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY station_id ORDER BY hour) AS k FROM s)
SELECT station_id, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, max(no2) AS peak_no2, avg(no2) AS mean_no2
FROM e GROUP BY station_id, k
"""


def benzene_case_lags(spark: SparkSession, base: str, max_lag: int = MAX_LAG) -> DataFrame:
    """How respiratory cases follow a station's benzene of the same day and of earlier days.

    The records of a station and day are reduced to a small state before they
    meet the benzene of each earlier day, so no record is repeated per lag.
    """
    air = resample(clean_sensor_readings(spark, base), "ts", ["c6h6_gt"], by=["station_id"], unit="day", fill_empty=False)
    air = air.filter("c6h6_gt IS NOT NULL").select("station_id", "day", F.col("c6h6_gt").alias("x"))
    rows = health_rows(spark, base).select("record_id", "updated_at", "report_date", "station_id", "respiratory_cases")
    y = F.col("respiratory_cases").cast("double")
    cases = current_health_records(rows).withColumn("report_day", report_day("report_date"))
    cases = cases.dropna(subset=["station_id", "report_day", "respiratory_cases"]).groupBy("station_id", "report_day").agg(
        F.count(y).alias("n"), F.avg(y).alias("mean_y"), (F.var_pop(y) * F.count(y)).alias("syy"), F.min(y).alias("low_y"), F.max(y).alias("high_y")
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    later = air.withColumn("lag_days", lags).withColumn("report_day", F.date_add("day", F.col("lag_days")))
    nothing = F.lit(0.0)
    met = later.join(cases, ["station_id", "report_day"]).withColumns(
        {"mean_x": F.col("x"), "low_x": F.col("x"), "high_x": F.col("x"), "sxx": nothing, "sxy": nothing}
    )
    # One partial state per lag and station also tells how many stations there are.
    partial = comoments.merged_states(met, ["lag_days", "station_id"])
    stations = partial.groupBy("lag_days").agg(F.count("station_id").alias("stations"))
    every = spark.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    found = every.join(comoments.merged_states(partial, ["lag_days"]), "lag_days", "left").join(stations, "lag_days", "left")
    fits = stats.with_fit_columns(found.fillna(0, ["n", "stations"]).select("lag_days", "stations", *stats.moments_of_state()))
    return fits.select("lag_days", "n", "stations", "r", "slope")


BENZENE_CASE_LAGS_SQL = f"""
WITH a AS (SELECT station_id, CAST(ts AS DATE) AS day, avg(c6h6_gt) AS x FROM ({S.CLEAN_SENSOR_SQL}) GROUP BY 1, 2 HAVING avg(c6h6_gt) IS NOT NULL),
h AS (SELECT station_id, {S.report_day_sql('report_date')} AS day, respiratory_cases AS y FROM {S.LATEST_HEALTH_SQL} WHERE respiratory_cases IS NOT NULL),
l AS (SELECT CAST(unnest(range({MAX_LAG + 1})) AS INT) AS lag_days),
p AS (SELECT lag_days, h.station_id, x, y FROM h JOIN l ON true JOIN a ON a.station_id = h.station_id AND a.day = h.day - lag_days)
SELECT lag_days, n, stations, r, slope FROM (
  SELECT lag_days, count(DISTINCT station_id) AS stations, {S.fit_sql('x', 'y')} FROM l LEFT JOIN p USING (lag_days) GROUP BY 1)
"""

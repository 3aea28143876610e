"""Indoor air sensor analyses over ``sensor_readings``.

Raw logger rows carry the reading time as day-first date text plus time
text, use -200 as the failure code, are sometimes re-sent, and arrive late.
``clean_sensor_readings`` turns them into a clean series per device (parsed
time, failure codes as missing, gaps filled by position); it writes that
table once and the other analyses of cleaned data read it.

Every function takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.functions.parsing import with_reading_time as add_reading_time
from aeriscope.operators import distribution, profile, quality, resample, series
from aeriscope.operators.reshape import series_long as to_long
from aeriscope.operators.series import DEFAULT_ROWS_PER_BLOCK
from aeriscope.plans import sql as S
from aeriscope.storage import input_version, materialize, new_table_path, read_table, write_table

MEASURES = ("co_gt", "c6h6_gt", "nox_gt", "no2_gt", "pt08_s5_o3", "temp_c", "rh")
# Column order and SQL types of the raw sensor table.
SENSOR_SCHEMA = (
    ("reading_id", "bigint"),
    ("device_id", "bigint"),
    ("station_id", "string"),
    ("date_text", "string"),
    ("time_text", "string"),
    *[(m, "double") for m in MEASURES],
    ("received_at", "timestamp_ntz"),
)
# Columns that identify a re-sent copy of a logger line.
COPY_KEY = ("device_id", "date_text", "time_text", *MEASURES)


def sensor_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def with_reading_time(df: DataFrame) -> DataFrame:
    return add_reading_time(df, "date_text", "time_text", "ts")


# ---------------------------------------------------------------- parsing


def parse_reading_time(spark: SparkSession, base: str) -> DataFrame:
    """Reading time of every raw row and whether it parsed."""
    rows = with_reading_time(sensor_rows(spark, base))
    return rows.select("reading_id", "ts", F.col("ts").isNotNull().alias("ok"))


PARSE_READING_TIME_SQL = f"""
SELECT reading_id, ts, ts IS NOT NULL AS ok
FROM (SELECT reading_id, {S.READING_TIME_SQL} AS ts FROM sensor_readings)
"""


# ---------------------------------------------------------------- cleaning


def clean(df: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Clean raw logger rows (lazy).

    In this order: parse the reading time, drop rows whose time does not
    parse, treat -200 and null as missing, and fill each measure per device
    by linear interpolation over the row's position in reading_id order
    among the kept rows. Re-sent copies stay as separate rows.
    """
    kept = with_reading_time(df).filter(F.col("ts").isNotNull())
    kept = kept.select(
        "reading_id", "device_id", "station_id", "ts", *[sentinel_to_null(m).alias(m) for m in MEASURES]
    )
    return series.interpolate_linear(kept, MEASURES, "reading_id", by=["device_id"], rows_per_block=rows_per_block)


def bad_time_rows(df: DataFrame) -> DataFrame:
    """Raw rows whose reading time does not parse."""
    return with_reading_time(df).filter(F.col("ts").isNull()).drop("ts")


def clean_sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned sensor series, written once as a table and read back.

    The rows dropped for an unparsable reading time are written to a
    quarantine table beside it (``clean_sensor_quarantine``).
    """
    raw = sensor_rows(spark, base)
    key = f"{base}@{input_version(raw)}"
    materialize(spark, "clean_sensor_quarantine", key, lambda: bad_time_rows(raw))
    return materialize(spark, "clean_sensor_readings", key, lambda: clean(raw))


CLEAN_SENSOR_READINGS_SQL = S.CLEAN_SENSOR_SQL


def interpolate_linear(spark: SparkSession, base: str) -> DataFrame:
    """Raw CO, NOx and NO2 of every row with gaps filled per device over file
    position (reading_id order); no row is dropped and times are ignored."""
    cols = ["co_gt", "nox_gt", "no2_gt"]
    raw = sensor_rows(spark, base).select("reading_id", "device_id", *[sentinel_to_null(c).alias(c) for c in cols])
    return series.interpolate_linear(raw, cols, "reading_id", by=["device_id"]).select("reading_id", *cols)


INTERPOLATE_LINEAR_SQL = S.interpolated_sql(
    "(SELECT reading_id, device_id, "
    + ", ".join(f"{S.nullif_failure(c)} AS {c}" for c in ("co_gt", "nox_gt", "no2_gt"))
    + " FROM sensor_readings)",
    ("co_gt", "nox_gt", "no2_gt"),
    "reading_id",
    "device_id",
    "reading_id",
)


def index_series(spark: SparkSession, base: str) -> DataFrame:
    """Dense file position of every row, overall (pos) and per device (device_pos)."""
    raw = sensor_rows(spark, base).select("reading_id", "device_id")
    overall = series.dense_position(raw, "reading_id", name="pos")
    return series.dense_position(overall, "reading_id", by=["device_id"], name="device_pos").select(
        "reading_id", "device_id", "pos", "device_pos"
    )


INDEX_SERIES_SQL = """
SELECT reading_id, device_id,
       row_number() OVER (ORDER BY reading_id) - 1 AS pos,
       row_number() OVER (PARTITION BY device_id ORDER BY reading_id) - 1 AS device_pos
FROM sensor_readings
"""


# ---------------------------------------------------------------- quality


def dedupe_sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per group of re-sent copies: its first line and the group size."""
    return quality.collapse_copies(sensor_rows(spark, base), COPY_KEY, "reading_id")


DEDUPE_SENSOR_READINGS_SQL = f"""
SELECT min(reading_id) AS reading_id, device_id, arg_min(station_id, reading_id) AS station_id,
       date_text, time_text, {', '.join(MEASURES)},
       arg_min(received_at, reading_id) AS received_at, count(*) AS copies
FROM sensor_readings
GROUP BY device_id, date_text, time_text, {', '.join(MEASURES)}
"""


def _no_values(df: DataFrame):
    cond = None
    for m in MEASURES:
        term = F.col(m).isNull() | (F.col(m) == -200)
        cond = term if cond is None else cond & term
    return cond


def sensor_reasons(df: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: bad_time, no_values, resent, or null (accepted)."""
    flagged = quality.flag_copies(with_reading_time(df), COPY_KEY, "reading_id", "_copy")
    reason = (
        F.when(F.col("ts").isNull(), "bad_time")
        .when(_no_values(flagged), "no_values")
        .when(F.col("_copy"), "resent")
    )
    return flagged.withColumn("reason", reason).drop("_copy")


def validate_sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    """Split raw rows into accepted and quarantined rows with a reason.

    Writes the accepted rows (``sensor_accepted``) and the quarantined rows
    with their reason (``sensor_quarantine``) as tables; returns reading_id
    and reason for every row.
    """
    raw = sensor_rows(spark, base)
    checked = write_table(sensor_reasons(raw), new_table_path(spark, "sensor_checked"))
    write_table(checked.filter(F.col("reason").isNull()).drop("reason"), new_table_path(spark, "sensor_accepted"))
    write_table(checked.filter(F.col("reason").isNotNull()), new_table_path(spark, "sensor_quarantine"))
    return checked.select("reading_id", "reason")


_NO_VALUES_SQL = " AND ".join(f"({m} IS NULL OR {m} = -200)" for m in MEASURES)
VALIDATE_SENSOR_READINGS_SQL = f"""
WITH t AS (
  SELECT *, {S.READING_TIME_SQL} AS ts,
         row_number() OVER (PARTITION BY device_id, date_text, time_text, {', '.join(MEASURES)}
                            ORDER BY reading_id) AS _k
  FROM sensor_readings)
SELECT reading_id,
       CASE WHEN ts IS NULL THEN 'bad_time' WHEN {_NO_VALUES_SQL} THEN 'no_values'
            WHEN _k > 1 THEN 'resent' END AS reason
FROM t
"""


def sensor_quality_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Per station: rows, unparsable times, failure codes and empty fields over
    the seven measures, re-sent copies, devices and the reading-time span.

    Re-sent copies are counted as the station's rows minus the groups of
    copies whose first line sits at that station, so no per-row join is
    needed.
    """
    raw = with_reading_time(sensor_rows(spark, base))
    failures = sum(F.when(F.col(m) == -200, 1).otherwise(0) for m in MEASURES)
    empties = sum(F.when(F.col(m).isNull(), 1).otherwise(0) for m in MEASURES)
    stats = raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("bad_time"),
        F.sum(failures).cast("long").alias("failure_codes"),
        F.sum(empties).cast("long").alias("empty_fields"),
        F.count_distinct("device_id").alias("devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    firsts = (
        raw.groupBy(*COPY_KEY)
        .agg(F.min(F.struct("reading_id", "station_id")).alias("_f"))
        .groupBy(F.col("_f.station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("_groups"))
    )
    return stats.join(firsts, "station_id", "left").select(
        "station_id",
        "rows",
        "bad_time",
        "failure_codes",
        "empty_fields",
        (F.col("rows") - F.coalesce("_groups", F.lit(0))).alias("resent"),
        "devices",
        "first_ts",
        "last_ts",
    )


SENSOR_QUALITY_BY_STATION_SQL = f"""
WITH t AS (
  SELECT *, {S.READING_TIME_SQL} AS ts,
         row_number() OVER (PARTITION BY device_id, date_text, time_text, {', '.join(MEASURES)}
                            ORDER BY reading_id) AS _k
  FROM sensor_readings)
SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       CAST(sum({' + '.join(f'CASE WHEN {m} = -200 THEN 1 ELSE 0 END' for m in MEASURES)}) AS BIGINT) AS failure_codes,
       CAST(sum({' + '.join(f'CASE WHEN {m} IS NULL THEN 1 ELSE 0 END' for m in MEASURES)}) AS BIGINT) AS empty_fields,
       count(*) FILTER (WHERE _k > 1) AS resent, count(DISTINCT device_id) AS devices,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM t GROUP BY station_id
"""


def late_arrival_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per station: rows with a reading time, rows later than 1 h and 48 h,
    the largest delay in seconds, and rows that arrived out of order (an
    earlier line of the same device has a later reading time)."""
    rows = with_reading_time(sensor_rows(spark, base)).filter(F.col("ts").isNotNull())
    rows = rows.select("reading_id", "device_id", "station_id", "ts", "received_at")
    rows = series.prior_max(rows, "ts", "reading_id", by=["device_id"], name="_prior")
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    return rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 3600).alias("late_1h"),
        F.count_if(delay > 172800).alias("late_48h"),
        F.max(delay).cast("long").alias("max_delay_s"),
        F.count_if(F.col("_prior") > F.col("ts")).alias("out_of_order"),
    )


LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM (SELECT *, {S.READING_TIME_SQL} AS ts FROM sensor_readings) WHERE ts IS NOT NULL),
d AS (SELECT station_id, ts, datesub('second', ts, received_at) AS delay,
             max(ts) OVER (PARTITION BY device_id ORDER BY reading_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM t)
SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 172800) AS late_48h, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE prior > ts) AS out_of_order
FROM d GROUP BY station_id
"""


# ---------------------------------------------------------------- profiles


def schema_info(spark: SparkSession, base: str) -> DataFrame:
    """Schema of the sensor table with non-null counts per column."""
    return profile.schema_info(sensor_rows(spark, base))


SCHEMA_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INT) AS position, '{c}' AS \"column\", '{t}' AS data_type, count({c}) AS non_null "
    "FROM sensor_readings"
    for i, (c, t) in enumerate(SENSOR_SCHEMA)
)


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null values per column of the sensor table."""
    return profile.null_counts(sensor_rows(spark, base))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls FROM sensor_readings" for c, _ in SENSOR_SCHEMA
)


def describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the seven raw measures, one row per statistic."""
    return profile.describe(sensor_rows(spark, base), MEASURES)


def _describe_sql() -> str:
    stats = [
        ("count", "CAST(count({c}) AS DOUBLE)"),
        ("mean", "avg({c})"),
        ("std", "stddev_samp({c})"),
        ("min", "min({c})"),
        ("25%", "quantile_cont({c}, 0.25)"),
        ("50%", "quantile_cont({c}, 0.5)"),
        ("75%", "quantile_cont({c}, 0.75)"),
        ("max", "max({c})"),
    ]
    parts = [
        f"SELECT '{name}' AS statistic, " + ", ".join(f"{expr.format(c=c)} AS {c}" for c in MEASURES)
        + " FROM sensor_readings"
        for name, expr in stats
    ]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _describe_sql()


def column_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, maximum and count of each cleaned measure."""
    return profile.column_bounds(clean_sensor_readings(spark, base), MEASURES)


COLUMN_BOUNDS_SQL = f"WITH c AS ({S.CLEAN_SENSOR_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS column, min({m}) AS min, max({m}) AS max, count({m}) AS count FROM c" for m in MEASURES
)


# ---------------------------------------------------------------- distributions


def histogram_bins(spark: SparkSession, base: str, nbins: int = 30) -> DataFrame:
    """Thirty-bin histogram of raw temperatures, failure codes excluded."""
    temps = sensor_rows(spark, base).select(sentinel_to_null("temp_c").alias("temp_c"))
    return distribution.equal_width_histogram(temps, "temp_c", nbins)


def _histogram_sql(values: str, col: str, nbins: int, extra: str = "") -> str:
    return f"""
WITH v AS ({values}), s AS (SELECT min({col}) AS lo, max({col}) AS hi FROM v),
b AS (SELECT CAST(i AS INT) AS bin,
             CASE WHEN hi = lo THEN lo ELSE lo + i * ((hi - lo) / {nbins}) END AS lower,
             CASE WHEN hi = lo THEN hi ELSE lo + (i + 1) * ((hi - lo) / {nbins}) END AS upper,
             hi = lo AS single, i = {nbins} - 1 AS last
      FROM s, range({nbins}) AS r(i) WHERE hi IS NOT NULL AND (hi > lo OR i = 0))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE b.single OR ({col} >= b.lower AND ({col} < b.upper OR (b.last AND {col} <= b.upper)))) AS count
       {extra}
FROM b
"""


HISTOGRAM_BINS_SQL = _histogram_sql(
    "SELECT temp_c FROM sensor_readings WHERE temp_c IS NOT NULL AND temp_c <> -200", "temp_c", 30
)


def range_distribution(
    spark: SparkSession, base: str, lo: float | None = None, hi: float | None = None, nbins: int = 30
) -> DataFrame:
    """Histogram of cleaned CO within [lo, hi] (default: its min and max) with
    the number of selected rows on every row."""
    co = clean_sensor_readings(spark, base).select("co_gt")
    if lo is None or hi is None:
        row = co.agg(F.min("co_gt"), F.max("co_gt")).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    hist = distribution.equal_width_histogram(co, "co_gt", nbins, lo, hi)
    selected = hist.agg(F.sum("count").alias("selected_rows"))
    return hist.crossJoin(F.broadcast(selected)).select(
        "bin", "lower", "upper", "count", F.col("selected_rows").cast("long").alias("selected_rows")
    )


RANGE_DISTRIBUTION_SQL = _histogram_sql(
    f"SELECT co_gt FROM ({S.CLEAN_SENSOR_SQL}) WHERE co_gt IS NOT NULL",
    "co_gt",
    30,
    ", (SELECT count(*) FROM v) AS selected_rows",
)


def approx_quantiles_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles 1, 25, 50, 75 and 99 of each cleaned measure, rank error <= 1%."""
    return distribution.approx_quantiles(
        clean_sensor_readings(spark, base), MEASURES, (0.01, 0.25, 0.5, 0.75, 0.99), accuracy=10000
    )


def approx_box_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of cleaned CO per station, rank error <= 1%."""
    return distribution.approx_box(clean_sensor_readings(spark, base), "co_gt", ["station_id"], accuracy=10000)


# ---------------------------------------------------------------- resampling


def resample_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of the cleaned measures per station, empty hours included."""
    return resample.resample(clean_sensor_readings(spark, base), "ts", MEASURES, by=["station_id"], unit="hour")


def _resample_sql(bucket_expr: str, name: str, step: str, cols) -> str:
    cast = "CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE)" if step == "day" else (
        "unnest(generate_series(lo, hi, INTERVAL 1 HOUR))"
    )
    means = ", ".join(f"avg({c}) AS {c}" for c in cols)
    return f"""
WITH c AS ({S.CLEAN_SENSOR_SQL}),
d AS (SELECT station_id, {bucket_expr} AS {name}, count(*) AS readings, {means} FROM c GROUP BY 1, 2),
b AS (SELECT station_id, min({name}) AS lo, max({name}) AS hi FROM d GROUP BY 1),
s AS (SELECT station_id, {cast} AS {name} FROM b)
SELECT s.station_id, s.{name}, coalesce(d.readings, 0) AS readings, {', '.join(f'd.{c}' for c in cols)}
FROM s LEFT JOIN d ON s.station_id = d.station_id AND s.{name} = d.{name}
"""


RESAMPLE_HOURLY_SQL = _resample_sql("date_trunc('hour', ts)", "hour", "hour", MEASURES)


def resample_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean CO and NOx per station after cleaning, empty days included."""
    return resample.resample(
        clean_sensor_readings(spark, base), "ts", ["co_gt", "nox_gt"], by=["station_id"], unit="day"
    )


RESAMPLE_DAILY_SQL = _resample_sql("CAST(ts AS DATE)", "day", "day", ("co_gt", "nox_gt"))


def series_long(spark: SparkSession, base: str) -> DataFrame:
    """Daily station series in long form: station_id, day, metric, value."""
    return to_long(resample_daily(spark, base), ["station_id", "day"], ["co_gt", "nox_gt"])


SERIES_LONG_SQL = f"""
WITH r AS ({RESAMPLE_DAILY_SQL})
SELECT station_id, day, 'co_gt' AS metric, co_gt AS value FROM r
UNION ALL SELECT station_id, day, 'nox_gt', nox_gt FROM r
"""


def minmax_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each station's daily CO and NOx means scaled to [0, 1] over its days.

    The scaling window is per station over daily rows, so it holds at most
    one row per calendar day.
    """
    daily = resample_daily(spark, base)
    w = Window.partitionBy("station_id")

    def norm(c: str):
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.when(hi > lo, (F.col(c) - lo) / (hi - lo))

    return daily.select("station_id", "day", norm("co_gt").alias("co_norm"), norm("nox_gt").alias("nox_norm"))


MINMAX_NORMALIZE_SQL = f"""
WITH r AS ({RESAMPLE_DAILY_SQL}),
m AS (SELECT *, min(co_gt) OVER w AS clo, max(co_gt) OVER w AS chi,
             min(nox_gt) OVER w AS nlo, max(nox_gt) OVER w AS nhi
      FROM r WINDOW w AS (PARTITION BY station_id))
SELECT station_id, day,
       CASE WHEN chi > clo THEN (co_gt - clo) / (chi - clo) END AS co_norm,
       CASE WHEN nhi > nlo THEN (nox_gt - nlo) / (nhi - nlo) END AS nox_norm
FROM m
"""


def device_hourly_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per device and calendar day of reading time: readings (rows with a
    parsed time), hours (distinct clock hours with at least one reading) and
    coverage = hours / 24. Days without any reading between a device's first and
    last day are listed with zeros, so loggers that go silent show up."""
    rows = with_reading_time(sensor_rows(spark, base)).filter(F.col("ts").isNotNull())
    per_hour = rows.groupBy("device_id", F.to_date("ts").alias("day"), F.hour("ts").alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_hour.groupBy("device_id", "day").agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("hours"))
    # Each day adds the silent days up to the device's next one.
    following = F.lead("day").over(Window.partitionBy("device_id").orderBy("day"))
    silent = F.when(F.datediff("_next", "day") > 1, F.sequence(F.date_add("day", 1), F.date_sub("_next", 1)))
    day = lambda d, readings, hours: F.struct(d.alias("day"), readings.cast("long").alias("readings"), hours.cast("long").alias("hours"))
    days = F.concat(
        F.array(day(F.col("day"), F.col("readings"), F.col("hours"))),
        F.transform(F.coalesce(silent, F.array().cast("array<date>")), lambda d: day(d, F.lit(0), F.lit(0))),
    )
    return per_day.withColumn("_next", following).select("device_id", F.inline(days)).withColumn("coverage", F.col("hours") / F.lit(24.0))


DEVICE_HOURLY_COVERAGE_SQL = f"""
WITH r AS (SELECT device_id, ts, CAST(ts AS DATE) AS day
           FROM (SELECT device_id, {S.READING_TIME_SQL} AS ts FROM sensor_readings) WHERE ts IS NOT NULL),
d AS (SELECT device_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY device_id)
SELECT d.device_id, d.day, count(ts) AS readings, count(DISTINCT hour(ts)) AS hours, count(DISTINCT hour(ts)) / 24.0 AS coverage
FROM d LEFT JOIN r ON d.device_id IS NOT DISTINCT FROM r.device_id AND d.day = r.day
GROUP BY 1, 2
"""

"""Analyses that join the environmental tables.

Air data is first reduced to one row per (station, day) or per day, and
health records to the current version of each record, so every join sees
pre-aggregated or deduplicated sides. The strategy is left to Spark's
adaptive execution: small sides are broadcast after their size is measured,
large ones shuffle on the keys, and hot keys are split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.labels import correlation_strength
from aeriscope.functions.parsing import report_day
from aeriscope.operators import comoments, joins, quality, ranking, resample, stats
from aeriscope.operators.columns import rename_key
from aeriscope.operators.timeseries import UnparsableTimesError, parse_timestamp_strict
from aeriscope.plans import sql as S
from aeriscope.plans.health import current_health_records, health_rows
from aeriscope.plans.sensor import clean_sensor_readings
from aeriscope.sources.catalog import load_required as open_required
from aeriscope.storage import read_table

AIR = ("co_gt", "nox_gt", "no2_gt")
HEALTH_OUTCOMES = ("respiratory_cases", "cardiovascular_cases", "hospital_admissions")
REPORT_TABLES = ("sensor_readings", "energy_readings", "city_air", "health_records")
REFERENCE_TABLES = (
    "sensor_readings",
    "stations",
    "buildings",
    "energy_readings",
    "health_records",
    "city_air",
    "pollutant_measurements",
    "countries",
)


def current_health_by_day(spark: SparkSession, base: str, cols=HEALTH_OUTCOMES) -> DataFrame:
    """Current health records with their report day (rows without one left out).

    Only the columns needed downstream are carried through the newest-version
    pick: rows equal in record_id and updated_at are copies, so the pick is
    the same row whatever columns travel with it.
    """
    rows = health_rows(spark, base).select("record_id", "updated_at", "report_date", "station_id", *cols)
    cur = current_health_records(rows).withColumn("day", report_day("report_date"))
    return cur.filter(F.col("day").isNotNull())


def station_day_air_health(spark: SparkSession, base: str) -> DataFrame:
    """Each current health record with its station's daily cleaned air means."""
    air = resample.resample(
        clean_sensor_readings(spark, base), "ts", AIR, by=["station_id"], unit="day", fill_empty=False
    ).drop("readings")
    health = current_health_by_day(spark, base).filter(F.col("station_id").isNotNull())
    return health.join(air, ["station_id", "day"]).select(
        "record_id", "station_id", "day", *AIR, *HEALTH_OUTCOMES
    )


_AIR_DAY_SQL = f"""(SELECT station_id, CAST(ts AS DATE) AS day, avg(co_gt) AS co_gt, avg(nox_gt) AS nox_gt,
       avg(no2_gt) AS no2_gt FROM ({S.CLEAN_SENSOR_SQL}) GROUP BY 1, 2)"""
STATION_DAY_AIR_HEALTH_SQL = f"""
SELECT h.record_id, h.station_id, h.day, a.co_gt, a.nox_gt, a.no2_gt,
       h.respiratory_cases, h.cardiovascular_cases, h.hospital_admissions
FROM (SELECT *, {S.report_day_sql('report_date')} AS day FROM {S.LATEST_HEALTH_SQL}) AS h
JOIN {_AIR_DAY_SQL} AS a ON h.station_id = a.station_id AND h.day = a.day
"""


def station_drivers(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per station, the three strongest air-outcome correlations over its
    joined station-days."""
    joined = station_day_air_health(spark, base)
    pairs = [(a, o) for a in AIR for o in HEALTH_OUTCOMES]
    fits = stats.pair_moments(joined, pairs, by=["station_id"], names=("predictor", "outcome"))
    fits = fits.withColumn("r", stats.moments_r()).filter(
        F.col("r").isNotNull()
    )
    order = [
        ranking.rounded_abs(F.col("r")).desc(),
        ranking.order_position(AIR, F.col("predictor")),
        ranking.order_position(HEALTH_OUTCOMES, F.col("outcome")),
    ]
    top = ranking.top_k_per_group(fits, ["station_id"], order, k)
    return top.select(
        "station_id", "rank", "predictor", "outcome", "n", "r", correlation_strength("r").alias("strength")
    )


def _station_pairs_sql() -> str:
    parts = []
    for pi, a in enumerate(AIR, start=1):
        for oi, o in enumerate(HEALTH_OUTCOMES, start=1):
            parts.append(
                f"SELECT station_id, '{a}' AS predictor, '{o}' AS outcome, {pi} AS pi, {oi} AS oi, "
                f"regr_count({o}, {a}) AS n, {S.pearson_sql(a, o)} AS r FROM j GROUP BY station_id"
            )
    return "\nUNION ALL\n".join(parts)


STATION_DRIVERS_SQL = f"""
WITH j AS ({STATION_DAY_AIR_HEALTH_SQL}),
p AS ({_station_pairs_sql()}),
q AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY round(abs(r), 12) DESC, pi, oi) AS INT) AS rank
      FROM p WHERE r IS NOT NULL)
SELECT station_id, rank, predictor, outcome, n, r,
       CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.4 THEN 'moderate'
            WHEN abs(r) >= 0.2 THEN 'weak' ELSE 'very weak' END AS strength
FROM q WHERE rank <= 3
"""


def air_health_regression(spark: SparkSession, base: str) -> DataFrame:
    """Respiratory cases of current health records on the day's mean CO over
    all devices: n, slope, intercept, r2 and r.

    The air side is one row per calendar day.
    """
    air = resample.resample(clean_sensor_readings(spark, base), "ts", ["co_gt"], unit="day", fill_empty=False)
    air = air.select("day", F.col("co_gt").alias("x"))
    health = current_health_by_day(spark, base, ["respiratory_cases"]).select("day", F.col("respiratory_cases").alias("y"))
    joined = health.join(air, "day").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return stats.pair_fits(joined, [("x", "y")]).select("n", "slope", "intercept", "r2", "r")


AIR_HEALTH_REGRESSION_SQL = f"""
WITH a AS (SELECT CAST(ts AS DATE) AS day, avg(co_gt) AS x FROM ({S.CLEAN_SENSOR_SQL}) GROUP BY 1),
h AS (SELECT {S.report_day_sql('report_date')} AS day, respiratory_cases AS y FROM {S.LATEST_HEALTH_SQL}),
j AS (SELECT x, y FROM h JOIN a ON h.day = a.day WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n, slope, intercept, r2, r FROM (SELECT {S.fit_sql('x', 'y')} FROM j)
"""


def join_air_health_city_day(spark: SparkSession, base: str) -> DataFrame:
    """Complete city air rows joined with complete health records of stations
    in the same city on the same date; shared names suffixed _x and _y."""
    left = joins.drop_incomplete(read_table(spark, base, "city_air")).withColumnRenamed("measured_on", "date")
    stations = read_table(spark, base, "stations").select("station_id", "city")
    health = joins.drop_incomplete(health_rows(spark, base)).withColumn("date", report_day("report_date"))
    health = health.filter(F.col("date").isNotNull()).join(stations, "station_id")
    right = health.select("date", "city", "record_id", "no2", "o3", "pm10", "respiratory_cases")
    joined = joins.join_with_suffix(left, right, ["city", "date"])
    return joined.select(
        "date",
        "city",
        F.col("country").alias("country_x"),
        "record_id",
        "no2_x",
        "no2_y",
        "o3_x",
        "o3_y",
        "pm10_x",
        "pm10_y",
        "respiratory_cases",
    )


_HEALTH_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in (
        "record_id report_date station_id aqi pm10 pm2_5 no2 so2 o3 temperature humidity wind_speed "
        "respiratory_cases cardiovascular_cases hospital_admissions health_impact_score health_impact_class "
        "updated_at"
    ).split()
)
_CITY_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in "country city measured_on pm2_5 pm10 o3 no2 so2 co aqi_value latitude longitude".split()
)
JOIN_AIR_HEALTH_CITY_DAY_SQL = f"""
WITH l AS (SELECT * FROM city_air WHERE {_CITY_COMPLETE}),
r AS (SELECT h.*, s.city FROM (SELECT *, {S.report_day_sql('report_date')} AS day FROM health_records
                                WHERE {_HEALTH_COMPLETE}) AS h
      JOIN stations s ON h.station_id = s.station_id)
SELECT l.measured_on AS date, l.city, l.country AS country_x, r.record_id, l.no2 AS no2_x, r.no2 AS no2_y,
       l.o3 AS o3_x, r.o3 AS o3_y, l.pm10 AS pm10_x, r.pm10 AS pm10_y, r.respiratory_cases
FROM l JOIN r ON l.city = r.city AND l.measured_on = r.day
WHERE r.day IS NOT NULL
"""


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Referential checks of station and building references against their tables."""

    def t(name: str) -> DataFrame:
        return read_table(spark, base, name)

    checks = [
        quality.orphan_check(t("sensor_readings"), "station_id", t("stations"), "station_id", "sensor_readings.station_id"),
        quality.orphan_check(t("health_records"), "station_id", t("stations"), "station_id", "health_records.station_id"),
        quality.orphan_check(t("energy_readings"), "building_id", t("buildings"), "building_id", "energy_readings.building_id"),
        quality.orphan_check(t("stations"), "building_id", t("buildings"), "building_id", "stations.building_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _orphan_sql(fact: str, key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{fact}.{key}' AS "check", count(*) AS rows, count(*) FILTER (WHERE f.{key} IS NULL) AS nulls,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL) AS orphans,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM {fact} f LEFT JOIN (SELECT DISTINCT {dim_key} AS k FROM {dim}) d ON f.{key} = d.k"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _orphan_sql("sensor_readings", "station_id", "stations", "station_id"),
        _orphan_sql("health_records", "station_id", "stations", "station_id"),
        _orphan_sql("energy_readings", "building_id", "buildings", "building_id"),
        _orphan_sql("stations", "building_id", "buildings", "building_id"),
    ]
)


def table_paths(base: str, names) -> dict[str, str]:
    return {n: f"{base.rstrip('/')}/{n}.parquet" for n in names}


def load_required(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the four report inputs, or one error naming every missing input."""
    _, counts = open_required(spark, table_paths(base, REPORT_TABLES))
    return counts


LOAD_REQUIRED_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS name, count(*) AS rows FROM {t}" for t in REPORT_TABLES)


def regress_on_first_columns(left: DataFrame, right: DataFrame, x: str, y: str) -> DataFrame:
    """Fit y (from ``right``) on x (from ``left``) over the rows of two tables
    that share dates in their first columns.

    Rows with a null in any column are dropped, each table's first column is
    parsed as a timestamp (one value that is not a timestamp fails the job)
    and renamed ``Date``, the tables are joined on it (names on both sides
    get ``_x`` and ``_y``), and the least-squares line is fitted: n, slope,
    intercept, r2 and r.
    """
    sides = []
    for df in (left, right):
        df = joins.drop_incomplete(df)
        key = df.columns[0]
        df = parse_timestamp_strict(df, key)
        sides.append(rename_key(df, 0, "Date"))
    shared = (set(sides[0].columns) & set(sides[1].columns)) - {"Date"}
    joined = joins.join_with_suffix(sides[0], sides[1], ["Date"])
    xs = f"{x}_x" if x in shared else x
    ys = f"{y}_y" if y in shared else y
    return stats.pair_fits(joined, [(xs, ys)]).select("n", "slope", "intercept", "r2", "r")


def fit_dated_files(files: dict[str, DataFrame]) -> DataFrame:
    """Fit every column of a second file on every column of a first one, by date.

    ``files`` holds the two tables under their names. The first column of each is
    the date; a value there that isn't one fails the job and names the file. Rows
    with a null are dropped. Every row of one file pairs with every row of that
    date in the other, but the pairs are never built: both files are summed up
    per date first (see ``comoments.joined_states``). One row per x and y: n
    (pairs), slope, intercept and r2.
    """
    dated = []
    for name, df in files.items():
        rows = rename_key(joins.drop_incomplete(df), 0, "Date")
        try:
            rows = parse_timestamp_strict(rows, "Date")
        except UnparsableTimesError as error:
            raise UnparsableTimesError(f"{name}: {error}") from error
        dated.append(rows.withColumn("Date", F.to_date("Date")))
    xs, ys = (df.columns[1:] for df in dated)
    states = comoments.joined_states(*dated, "Date", xs, ys).drop("Date")
    every = dated[0].sparkSession.createDataFrame([(x, y) for x in xs for y in ys], "x string, y string")
    found = every.join(comoments.merged_states(states, ["x", "y"]), ["x", "y"], "left").fillna(0, "n")
    fits = stats.with_fit_columns(found.select("x", "y", *stats.moments_of_state()))
    r2 = F.when(F.col("spread_y"), F.col("r2")).alias("r2")
    return fits.select("x", "y", "n", "slope", "intercept", r2)

"""Analyses that bring several tables together by place and time.

Country and city names are compared without regard to case and surrounding
blanks. Every table is reduced to one row per place and period before it meets
another, so no join multiplies raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.numeric import plain_decimal
from aeriscope.functions.parsing import pollutant_code, report_day
from aeriscope.operators import stats
from aeriscope.operators.resample import hour_start
from aeriscope.operators.timeseries import align_columns
from aeriscope.plans import sql as S
from aeriscope.plans.energy import energy_rows, with_kwh
from aeriscope.plans.global_air import city_rows, measurement_rows
from aeriscope.plans.health import current_health_records, health_rows
from aeriscope.plans.sensor import clean_sensor_readings
from aeriscope.storage import new_table_path, read_table, write_table

#: Columns of the wide air table and the pollutants they hold.
POLLUTANTS = {"pm2_5": "PM2.5", "pm10": "PM10", "o3": "O3", "no2": "NO2", "so2": "SO2", "co": "CO"}
PLACE = ("country", "city")


def _plain(c: str) -> Column:
    return F.lower(F.trim(c)).alias(c)


def with_plain_places(df: DataFrame) -> DataFrame:
    """``df`` with country and city in lower case without outer blanks; rows lacking either go."""
    named = df.withColumns({c: _plain(c) for c in PLACE})
    return named.filter("country IS NOT NULL AND city IS NOT NULL")


def reconcile_air_sources(spark: SparkSession, base: str) -> DataFrame:
    """The wide and the long air-quality table side by side per city, day and pollutant.

    Per side: how many values were used and their mean. Missing, unreadable and
    negative values are left out; wide rows that repeat exactly count once.
    """
    keys = [*PLACE, "day", "pollutant"]

    def side(values: DataFrame, name: str) -> DataFrame:
        kept = values.filter((F.col("value") >= 0) & ~F.isnan("value"))
        return kept.groupBy(*keys).agg(F.count("value").alias(f"{name}_n"), F.avg("value").alias(f"{name}_mean"))

    wide = with_plain_places(city_rows(spark, base)).distinct().withColumn("pm2_5", plain_decimal("pm2_5"))
    cells = [F.struct(F.lit(p).alias("pollutant"), F.col(c).cast("double").alias("value")) for c, p in POLLUTANTS.items()]
    wide = wide.select(*PLACE, F.col("measured_on").alias("day"), F.inline(F.array(*cells)))
    long = with_plain_places(measurement_rows(spark, base)).select(
        *PLACE,
        F.to_date("measured_at").alias("day"),
        pollutant_code("pollutant").alias("pollutant"),
        plain_decimal("value_text").alias("value"),
    )
    both = align_columns(side(wide, "wide"), side(long.filter(F.col("pollutant").isin(*POLLUTANTS.values())), "long"), keys)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return both.select(*keys, count("wide_n"), "wide_mean", count("long_n"), "long_mean")


_PLAIN_PLACE = "lower(trim(country)) AS country, lower(trim(city)) AS city"
_WIDE_SQL = "\nUNION ALL\n".join(
    f"SELECT country, city, measured_on AS day, '{p}' AS pollutant, {S.plain_decimal_sql(c) if c == 'pm2_5' else c} AS value FROM w"
    for c, p in POLLUTANTS.items()
)
RECONCILE_AIR_SOURCES_SQL = f"""
WITH w AS (SELECT DISTINCT * REPLACE (lower(trim(country)) AS country, lower(trim(city)) AS city) FROM city_air),
a AS (SELECT country, city, day, pollutant, count(*) AS n, avg(value) AS mean FROM ({_WIDE_SQL})
      WHERE value >= 0 AND NOT isnan(value) AND country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (SELECT {_PLAIN_PLACE}, CAST(measured_at AS DATE) AS day, upper(replace(pollutant, ' ', '')) AS pollutant,
             {S.plain_decimal_sql('value_text')} AS value FROM pollutant_measurements),
b AS (SELECT country, city, day, pollutant, count(*) AS n, avg(value) AS mean FROM m
      WHERE value >= 0 AND country IS NOT NULL AND city IS NOT NULL AND pollutant IN {tuple(POLLUTANTS.values())} GROUP BY 1, 2, 3, 4)
SELECT country, city, day, pollutant, coalesce(a.n, 0) AS wide_n, a.mean AS wide_mean, coalesce(b.n, 0) AS long_n, b.mean AS long_mean
FROM a FULL JOIN b USING (country, city, day, pollutant)
"""


def ventilation_energy_air(spark: SparkSession, base: str) -> DataFrame:
    """Energy use and indoor CO and NOx in the same hours, per ventilation system.

    Meter rows and readings are first reduced to one mean per building and hour,
    so each hour of a building weighs the same. Exactly repeated meter rows count once.
    """
    hosts = read_table(spark, base, "stations").select("station_id", "building_id").filter("building_id IS NOT NULL")
    air = clean_sensor_readings(spark, base).select("station_id", hour_start("ts").alias("hour"), "co_gt", "nox_gt")
    air = air.join(hosts, "station_id").groupBy("building_id", "hour").agg(F.avg("co_gt").alias("co"), F.avg("nox_gt").alias("nox"))
    energy = with_kwh(energy_rows(spark, base).distinct()).filter("kwh IS NOT NULL")
    energy = energy.groupBy("building_id", hour_start("meter_time").alias("hour")).agg(F.avg("kwh").alias("kwh"))
    systems = read_table(spark, base, "buildings").select("building_id", F.lower(F.trim("ventilation_system")).alias("ventilation_system"))
    hours = energy.join(air, ["building_id", "hour"]).join(systems.filter("ventilation_system IS NOT NULL"), "building_id")
    hours = write_table(hours, new_table_path(spark, "building-hours"))
    means = hours.groupBy("ventilation_system").agg(
        F.countDistinct("building_id").alias("buildings"),
        F.count("kwh").alias("building_hours"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("kwh", "co", "nox")],
    )
    related = stats.pair_moments(hours, [("co", "kwh"), ("nox", "kwh")], by=["ventilation_system"])
    r = related.withColumn("r", stats.moments_r()).groupBy("ventilation_system").agg(
        *[F.max(F.when(F.col("x") == c, F.col("r"))).alias(f"r_kwh_{c}") for c in ("co", "nox")]
    )
    return means.join(r, "ventilation_system")


VENTILATION_ENERGY_AIR_SQL = f"""
WITH a AS (SELECT building_id, date_trunc('hour', ts) AS hour, avg(co_gt) AS co, avg(nox_gt) AS nox
           FROM ({S.CLEAN_SENSOR_SQL}) JOIN stations USING (station_id) WHERE building_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT building_id, date_trunc('hour', meter_time) AS hour, avg({S.plain_decimal_sql('energy_consumption_kwh')}) AS kwh
      FROM (SELECT DISTINCT * FROM energy_readings) GROUP BY 1, 2 HAVING kwh IS NOT NULL),
j AS (SELECT lower(trim(ventilation_system)) AS ventilation_system, building_id, kwh, co, nox
      FROM e JOIN a USING (building_id, hour) JOIN buildings USING (building_id) WHERE ventilation_system IS NOT NULL)
SELECT ventilation_system, count(DISTINCT building_id) AS buildings, count(*) AS building_hours, avg(kwh) AS mean_kwh,
       avg(co) AS mean_co, avg(nox) AS mean_nox, {S.pearson_sql('co', 'kwh')} AS r_kwh_co, {S.pearson_sql('nox', 'kwh')} AS r_kwh_nox
FROM j GROUP BY 1
"""


def city_month_overview(spark: SparkSession, base: str) -> DataFrame:
    """Indoor CO, outdoor PM2.5, energy use and respiratory cases per city and month."""
    month = lambda c: F.trunc(c, "month").alias("month")
    places = read_table(spark, base, "stations").select("station_id", *PLACE, "setting")
    buildings = read_table(spark, base, "buildings").select("building_id", *PLACE)
    indoor = clean_sensor_readings(spark, base).select("station_id", month("ts"), "co_gt").join(places.filter("setting = 'indoor'"), "station_id")
    outdoor = with_plain_places(city_rows(spark, base)).distinct().select(*PLACE, month("measured_on"), plain_decimal("pm2_5").alias("value"))
    energy = with_kwh(energy_rows(spark, base).distinct()).select("building_id", month("meter_time"), "kwh").join(buildings, "building_id")
    cases = current_health_records(health_rows(spark, base).select("record_id", "updated_at", "report_date", "station_id", "respiratory_cases"))
    cases = cases.select("station_id", month(report_day("report_date")), "respiratory_cases").join(places, "station_id")
    parts = []
    for rows, value, name in (
        (indoor, F.avg("co_gt"), "indoor_co"),
        (outdoor, F.avg("value"), "outdoor_pm2_5"),
        (energy, F.avg("kwh"), "mean_kwh"),
        (cases, F.sum("respiratory_cases"), "respiratory_cases"),
    ):
        found = with_plain_places(rows).filter("month IS NOT NULL").groupBy(*PLACE, "month").agg(value.alias(name))
        parts.append(found.filter(F.col(name).isNotNull()))
    out = parts[0]
    for part in parts[1:]:
        out = align_columns(out, part, [*PLACE, "month"])
    return out


_MONTH = "CAST(date_trunc('month', {}) AS DATE)"
CITY_MONTH_OVERVIEW_SQL = f"""
WITH r AS (
  SELECT {_PLAIN_PLACE}, {_MONTH.format('ts')} AS month, co_gt AS co, NULL AS pm, NULL AS kwh, NULL AS cases
  FROM ({S.CLEAN_SENSOR_SQL}) JOIN stations USING (station_id) WHERE setting = 'indoor'
  UNION ALL
  SELECT country, city, {_MONTH.format('measured_on')}, NULL, {S.plain_decimal_sql('pm2_5')}, NULL, NULL
  FROM (SELECT DISTINCT * REPLACE (lower(trim(country)) AS country, lower(trim(city)) AS city) FROM city_air)
  UNION ALL
  SELECT lower(trim(b.country)), lower(trim(b.city)), {_MONTH.format('meter_time')}, NULL, NULL, {S.plain_decimal_sql('energy_consumption_kwh')}, NULL
  FROM (SELECT DISTINCT * FROM energy_readings) AS e JOIN buildings AS b ON e.building_id = b.building_id
  UNION ALL
  SELECT lower(trim(country)), lower(trim(city)), {_MONTH.format(S.report_day_sql('report_date'))}, NULL, NULL, NULL, respiratory_cases
  FROM {S.LATEST_HEALTH_SQL} AS h JOIN stations AS s ON h.station_id = s.station_id)
SELECT * FROM (SELECT country, city, month, avg(co) AS indoor_co, avg(pm) AS outdoor_pm2_5, avg(kwh) AS mean_kwh,
                      CAST(sum(cases) AS BIGINT) AS respiratory_cases
               FROM r WHERE country IS NOT NULL AND city IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3)
WHERE coalesce(indoor_co, outdoor_pm2_5, mean_kwh, respiratory_cases) IS NOT NULL
"""

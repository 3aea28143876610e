"""Building energy analyses over ``energy_readings``.

The meter export stores kWh as text. ``kwh`` reads it as a plain decimal
number after trimming surrounding blanks; thousands separators, decimal
commas, words, hex forms, NaN, infinities and empty text give null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.numeric import plain_decimal
from aeriscope.operators import joins, profile, reshape, stats
from aeriscope.plans import sql as S
from aeriscope.storage import new_table_path, read_table, write_table

ENERGY_COLUMNS = ("kwh", "temperature_c", "humidity_pct", "occupancy_count")
GUARD_COLUMNS = (
    "building_type",
    "ventilation_system",
    "energy_consumption_kwh",
    "temperature_c",
    "humidity_pct",
    "occupancy_count",
    "floor_area_m2",
)
GROUPINGS = ("building_type", "ventilation_system")


def energy_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "energy_readings")


def with_kwh(df: DataFrame) -> DataFrame:
    return df.withColumn("kwh", plain_decimal("energy_consumption_kwh"))


_KWH_SQL = S.plain_decimal_sql("energy_consumption_kwh")


def validate_energy_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every meter row with its kWh as a number and whether it read.

    Rows whose kWh cannot be read are also written to a quarantine table
    (``energy_quarantine``).
    """
    checked = with_kwh(energy_rows(spark, base)).withColumn("valid", F.col("kwh").isNotNull())
    written = write_table(checked, new_table_path(spark, "energy_checked"))
    write_table(written.filter(~F.col("valid")), new_table_path(spark, "energy_quarantine"))
    return written


VALIDATE_ENERGY_READINGS_SQL = f"""
SELECT *, kwh IS NOT NULL AS valid FROM (SELECT *, {_KWH_SQL} AS kwh FROM energy_readings)
"""


def energy_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean kWh per building type and per ventilation system, raw group values.

    Both groupings come from one aggregate: each row is emitted once per
    grouping, and partial aggregation collapses them before the shuffle.
    """
    rows = with_kwh(energy_rows(spark, base)).filter(F.col("kwh").isNotNull())
    long = rows.select(
        F.inline(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group_value")) for g in GROUPINGS])),
        "kwh",
    ).filter(F.col("group_value").isNotNull())
    return long.groupBy("grouping", "group_value").agg(
        F.avg("kwh").alias("mean_kwh"), F.count(F.lit(1)).alias("rows")
    )


ENERGY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grouping, {g} AS group_value, avg(kwh) AS mean_kwh, count(*) AS rows "
    f"FROM (SELECT *, {_KWH_SQL} AS kwh FROM energy_readings) WHERE kwh IS NOT NULL AND {g} IS NOT NULL GROUP BY {g}"
    for g in GROUPINGS
)


def energy_by_type_and_ventilation(spark: SparkSession, base: str) -> DataFrame:
    """kWh statistics per (building type, ventilation system), names trimmed
    and compared without case, written in lower case."""
    rows = with_kwh(energy_rows(spark, base)).select(
        F.lower(F.trim("building_type")).alias("building_type"),
        F.lower(F.trim("ventilation_system")).alias("ventilation_system"),
        "kwh",
    )
    rows = rows.filter(
        F.col("kwh").isNotNull() & F.col("building_type").isNotNull() & F.col("ventilation_system").isNotNull()
    )
    return rows.groupBy("building_type", "ventilation_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("kwh").alias("mean_kwh"),
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
    )


ENERGY_BY_TYPE_AND_VENTILATION_SQL = f"""
SELECT building_type, ventilation_system, count(*) AS rows, avg(kwh) AS mean_kwh, min(kwh) AS min_kwh,
       max(kwh) AS max_kwh
FROM (SELECT lower(trim(building_type)) AS building_type, lower(trim(ventilation_system)) AS ventilation_system,
             {_KWH_SQL} AS kwh FROM energy_readings)
WHERE kwh IS NOT NULL AND building_type IS NOT NULL AND ventilation_system IS NOT NULL
GROUP BY 1, 2
"""


def energy_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Long Pearson matrix of kWh, temperature, humidity and occupancy (16 rows)."""
    return stats.correlation_matrix(with_kwh(energy_rows(spark, base)), ENERGY_COLUMNS)


ENERGY_CORRELATION_MATRIX_SQL = S.matrix_sql(f"(SELECT *, {_KWH_SQL} AS kwh FROM energy_readings)", ENERGY_COLUMNS)


def trend_by_building_type(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of kWh on indoor temperature per building type."""
    rows = with_kwh(energy_rows(spark, base)).filter(
        F.col("kwh").isNotNull() & F.col("temperature_c").isNotNull() & F.col("building_type").isNotNull()
    )
    fits = stats.pair_fits(rows, [("temperature_c", "kwh")], by=["building_type"])
    return fits.select("building_type", "n", "slope", "intercept", "r2")


TREND_BY_BUILDING_TYPE_SQL = f"""
SELECT building_type, n, slope, intercept, r2 FROM (
  SELECT building_type, {S.fit_sql('temperature_c', 'kwh')}
  FROM (SELECT *, {_KWH_SQL} AS kwh FROM energy_readings)
  WHERE kwh IS NOT NULL AND temperature_c IS NOT NULL AND building_type IS NOT NULL
  GROUP BY building_type)
"""


def check_columns(spark: SparkSession, base: str) -> DataFrame:
    """Are the columns the energy analysis needs present, numeric and non-empty?"""
    return profile.check_columns(energy_rows(spark, base), GUARD_COLUMNS)


# Columns of the meter export that are numeric.
_ENERGY_NUMERIC = ("building_id", "temperature_c", "humidity_pct", "occupancy_count")
_ENERGY_PRESENT = (
    "building_id",
    "meter_time",
    "building_type",
    "ventilation_system",
    "energy_consumption_kwh",
    "temperature_c",
    "humidity_pct",
    "occupancy_count",
)
CHECK_COLUMNS_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{c}' AS \"column\", true AS present, {str(c in _ENERGY_NUMERIC).lower()} AS numeric, "
        f"count({c}) > 0 AS has_values FROM energy_readings"
    )
    if c in _ENERGY_PRESENT
    else f"SELECT '{c}' AS \"column\", false AS present, false AS numeric, false AS has_values"
    for c in GUARD_COLUMNS
)


def bar_totals(spark: SparkSession, base: str) -> DataFrame:
    """Positive, negative and net occupancy sums per building over complete rows."""
    complete = joins.drop_incomplete(energy_rows(spark, base))
    return reshape.signed_totals(complete, "building_id", "occupancy_count")


BAR_TOTALS_SQL = """
SELECT building_id, CAST(coalesce(sum(occupancy_count) FILTER (WHERE occupancy_count > 0), 0) AS BIGINT) AS positive,
       CAST(coalesce(sum(occupancy_count) FILTER (WHERE occupancy_count < 0), 0) AS BIGINT) AS negative,
       CAST(coalesce(sum(occupancy_count), 0) AS BIGINT) AS net, count(*) AS rows
FROM energy_readings
WHERE building_id IS NOT NULL AND meter_time IS NOT NULL AND building_type IS NOT NULL
  AND ventilation_system IS NOT NULL AND energy_consumption_kwh IS NOT NULL AND temperature_c IS NOT NULL
  AND humidity_pct IS NOT NULL AND occupancy_count IS NOT NULL
GROUP BY building_id
"""


def energy_overview(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The energy report's parts: guard, grouped means, pair means, correlations, trends."""
    return {
        "guard": check_columns(spark, base),
        "group_means": energy_report(spark, base),
        "pair_means": energy_by_type_and_ventilation(spark, base),
        "correlations": energy_correlation_matrix(spark, base),
        "trends": trend_by_building_type(spark, base),
    }


def energy_intensity_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Energy use per floor area by building type.

    Rows that the export repeats exactly count once. Meter rows with a
    readable kWh are summed per building first (so the
    join with the building table sees one row per building), then joined
    with ``buildings`` on building_id. Per building type of the building
    table (null types left out): buildings with a positive floor area and
    their meter rows and kWh, the mean over those buildings of kWh per m2,
    and buildings_without_area (null or non-positive area).
    """
    per_building = (
        with_kwh(energy_rows(spark, base).distinct())
        .filter(F.col("kwh").isNotNull())
        .groupBy("building_id")
        .agg(F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("rows"))
    )
    buildings = read_table(spark, base, "buildings").select("building_id", "building_type", "floor_area_m2")
    joined = per_building.join(buildings, "building_id").filter(F.col("building_type").isNotNull())
    has_area = F.col("floor_area_m2") > 0
    return joined.groupBy("building_type").agg(
        F.count_if(has_area).alias("buildings"),
        F.coalesce(F.sum(F.when(has_area, F.col("rows"))), F.lit(0)).cast("long").alias("rows"),
        F.sum(F.when(has_area, F.col("kwh"))).alias("total_kwh"),
        F.avg(F.when(has_area, F.col("kwh") / F.col("floor_area_m2"))).alias("mean_kwh_per_m2"),
        F.count_if(~has_area | F.col("floor_area_m2").isNull()).alias("buildings_without_area"),
    )


ENERGY_INTENSITY_BY_TYPE_SQL = f"""
WITH p AS (SELECT building_id, sum(kwh) AS kwh, count(*) AS rows
           FROM (SELECT building_id, {_KWH_SQL} AS kwh FROM (SELECT DISTINCT * FROM energy_readings)) WHERE kwh IS NOT NULL GROUP BY 1),
j AS (SELECT p.*, b.building_type, b.floor_area_m2 FROM p JOIN buildings b ON p.building_id = b.building_id
      WHERE b.building_type IS NOT NULL)
SELECT building_type, count(*) FILTER (WHERE floor_area_m2 > 0) AS buildings,
       CAST(coalesce(sum(rows) FILTER (WHERE floor_area_m2 > 0), 0) AS BIGINT) AS rows,
       sum(kwh) FILTER (WHERE floor_area_m2 > 0) AS total_kwh,
       avg(kwh / floor_area_m2) FILTER (WHERE floor_area_m2 > 0) AS mean_kwh_per_m2,
       count(*) FILTER (WHERE floor_area_m2 IS NULL OR floor_area_m2 <= 0) AS buildings_without_area
FROM j GROUP BY building_type
"""


def energy_scatter_points(spark: SparkSession, base: str) -> DataFrame:
    """Points of energy use over temperature, humidity and occupancy, by building type.

    Points that coincide are one row with their number; building types count as written.
    """
    rows = with_kwh(energy_rows(spark, base)).filter("kwh IS NOT NULL AND building_type IS NOT NULL")
    factors = [F.struct(F.lit(c).alias("factor"), F.col(c).cast("double").alias("x")) for c in ENERGY_COLUMNS[1:]]
    points = rows.select("building_type", F.col("kwh").alias("y"), F.inline(F.array(*factors))).filter("x IS NOT NULL")
    return points.groupBy("factor", "building_type", "x", "y").agg(F.count(F.lit(1)).alias("points"))


ENERGY_SCATTER_POINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS factor, building_type, CAST({c} AS DOUBLE) AS x, {_KWH_SQL} AS y, count(*) AS points "
    f"FROM energy_readings WHERE {_KWH_SQL} IS NOT NULL AND building_type IS NOT NULL AND {c} IS NOT NULL GROUP BY 2, 3, 4"
    for c in ENERGY_COLUMNS[1:]
)

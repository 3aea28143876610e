"""The nightly run: clean tables from all raw ones, with every row accounted for.

Each raw row ends in one of three groups, judged in this order: repeated (a
row that says the same as another, or an outdated version of it), quarantined
(its time, number or class can't be read), or accepted.

A run writes one table per source, split into the folders ``status=accepted``
and ``status=quarantined``. Both hold the raw columns, what was read from them,
``copies`` (input rows that the row stands for) and ``reason``. The counts are
written last. They name the run's folder and mark it as complete, so running
again on the same input finds them and writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.functions.numeric import plain_decimal, sentinel_to_null
from aeriscope.functions.parsing import impact_class, report_day
from aeriscope.operators.quality import collapse_copies
from aeriscope.plans import sql as S
from aeriscope.plans.sensor import COPY_KEY, MEASURES, with_reading_time
from aeriscope.storage import input_version, new_table_path, read_table, shared_dir


def equal_rows(df: DataFrame) -> DataFrame:
    """One of the rows that are equal in all columns, with ``copies``."""
    return df.groupBy(*[quote(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def newest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the largest ``version`` of each ``key``, with ``copies``."""
    rest = [quote(c) for c in df.columns if c not in (key, version)]
    grouped = df.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(key, "_row.*", "copies")


def checked_sensors(df: DataFrame) -> DataFrame:
    read = with_reading_time(collapse_copies(df, COPY_KEY, "reading_id"))
    return read.withColumns({m: sentinel_to_null(m) for m in MEASURES}).withColumn("reason", F.when(F.col("ts").isNull(), "bad_time"))


def checked_energy(df: DataFrame) -> DataFrame:
    read = equal_rows(df).withColumn("kwh", plain_decimal("energy_consumption_kwh"))
    return read.withColumn("reason", F.when(F.col("kwh").isNull(), "bad_kwh"))


def checked_health(df: DataFrame) -> DataFrame:
    read = newest_rows(df, "record_id", "updated_at").withColumns(
        {"report_day": report_day("report_date"), "impact_class": impact_class("health_impact_class")}
    )
    return read.withColumn("reason", F.when(F.col("report_day").isNull(), "bad_date").when(F.col("impact_class").isNull(), "bad_class"))


def checked_cities(df: DataFrame) -> DataFrame:
    read = equal_rows(df).withColumn("pm2_5_value", plain_decimal("pm2_5"))
    return read.withColumn("reason", F.when(F.col("pm2_5_value").isNull(), "bad_pm2_5"))


def checked_pollutants(df: DataFrame) -> DataFrame:
    read = df.withColumns({"copies": F.lit(1).cast("long"), "value": plain_decimal("value_text")})
    return read.withColumn("reason", F.when(F.col("value").isNull(), "bad_value"))


CHECKS = {
    "sensor_readings": checked_sensors,
    "energy_readings": checked_energy,
    "health_records": checked_health,
    "city_air": checked_cities,
    "pollutant_measurements": checked_pollutants,
}


def clean_tables(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Build the clean tables of ``base`` under ``root``, unless they are there.

    Returns one row per table: table_name, input_rows, repeated, quarantined,
    accepted, and ``folder``, where the table was written. An empty table gives
    zeros.
    """
    raw = {name: read_table(spark, base, name) for name in CHECKS}
    version = "-".join(input_version(df)[:12] for df in raw.values())
    done = f"{root}/counts-{version}"
    try:
        return spark.read.parquet(done)
    except AnalysisException:
        pass  # not built yet
    counts = None
    for name, check in CHECKS.items():
        folder = new_table_path(spark, f"clean-{name}")
        status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
        written = check(raw[name]).withColumn("status", status)
        written.write.partitionBy("status").parquet(folder)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        row = spark.read.schema(written.schema).parquet(folder).agg(
            F.lit(name).alias("table_name"),
            total("copies").alias("input_rows"),
            total(F.col("copies") - 1).alias("repeated"),
            F.count("reason").alias("quarantined"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.lit(folder).alias("folder"),
        )
        counts = row if counts is None else counts.unionByName(row)
    counts.coalesce(1).write.mode("append").parquet(done)
    return spark.read.parquet(done)


def build_clean_tables(spark: SparkSession, base: str) -> DataFrame:
    """Clean all raw tables under the session's shared folder and count the rows."""
    return clean_tables(spark, base, f"{shared_dir(spark)}/aeriscope/clean-tables").drop("folder")


def _counts_sql(name: str, groups: str) -> str:
    """Counts of a table from a row per group of repeated rows: n and bad."""
    return f"""
SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS input_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated,
       count(*) FILTER (bad) AS quarantined, count(*) FILTER (NOT bad) AS accepted FROM ({groups})"""


_CLASSES = "('low', 'moderate', 'high', 'very high')"
BUILD_CLEAN_TABLES_SQL = "\nUNION ALL".join(
    [
        _counts_sql(
            "sensor_readings",
            f"SELECT count(*) AS n, {S.READING_TIME_SQL} IS NULL AS bad FROM sensor_readings GROUP BY {', '.join(COPY_KEY)}",
        ),
        _counts_sql(
            "energy_readings",
            f"SELECT n, {S.plain_decimal_sql('energy_consumption_kwh')} IS NULL AS bad "
            "FROM (SELECT *, count(*) AS n FROM energy_readings GROUP BY ALL)",
        ),
        _counts_sql(
            "health_records",
            f"""SELECT n, {S.report_day_sql('report_date')} IS NULL OR coalesce(lower(trim(health_impact_class)), '') NOT IN {_CLASSES} AS bad
            FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS n FROM health_records
                  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC NULLS LAST) = 1)""",
        ),
        _counts_sql(
            "city_air", f"SELECT n, {S.plain_decimal_sql('pm2_5')} IS NULL AS bad FROM (SELECT *, count(*) AS n FROM city_air GROUP BY ALL)"
        ),
        _counts_sql("pollutant_measurements", f"SELECT 1 AS n, {S.plain_decimal_sql('value_text')} IS NULL AS bad FROM pollutant_measurements"),
    ]
)

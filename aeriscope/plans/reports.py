"""Multi-part reports and their single-table form.

A report is a dict of named DataFrames. ``report_table`` stacks the parts
into one table of (section, line, record) rows, ``record`` being the part's
row as JSON, so a whole report can be written, shipped or compared as one
DataFrame. Each part is computed by its own Spark plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.operators import distribution, reshape, resample, stats
from aeriscope.plans.global_air import global_air_overview
from aeriscope.plans.health import health_impact_report as health_parts
from aeriscope.plans.sensor import clean_sensor_readings

DEFAULT_METRICS = ("co_gt", "nox_gt")


def report_table(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per part row: section, line (1-based order within the part by
    its columns from left to right) and record (the row as JSON, nulls included)."""
    out = None
    for name, df in parts.items():
        columns = [F.col(quote(c)) for c in df.columns]
        rec = df.select(
            F.lit(name).alias("section"),
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*columns)).cast("int").alias("line"),
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = rec if out is None else out.unionByName(rec)
    return out


def indoor_air_parts(spark: SparkSession, base: str, metrics: Sequence[str] = DEFAULT_METRICS) -> dict[str, DataFrame]:
    """Indoor air report after cleaning: hourly and daily trends of the chosen
    measures over all devices (long form), their correlation matrix, and the
    histogram and density curve of the first measure."""
    metrics = list(metrics)
    clean = clean_sensor_readings(spark, base)
    hourly = resample.resample(clean, "ts", metrics, unit="hour")
    daily = resample.resample(clean, "ts", metrics, unit="day")
    return {
        "hourly_trend": reshape.series_long(hourly, ["hour"], metrics),
        "daily_trend": reshape.series_long(daily, ["day"], metrics),
        "correlations": stats.correlation_matrix(clean, metrics),
        "histogram": distribution.histogram_auto(clean, metrics[0]),
        "density": distribution.kde(clean, metrics[0]),
    }


def indoor_air_report(spark: SparkSession, base: str) -> DataFrame:
    """The indoor air report as one table."""
    return report_table(indoor_air_parts(spark, base))


def health_impact_report(spark: SparkSession, base: str) -> DataFrame:
    """The health impact report as one table."""
    return report_table(health_parts(spark, base))


def global_air_report(spark: SparkSession, base: str) -> DataFrame:
    """The global air report as one table."""
    return report_table(global_air_overview(spark, base))

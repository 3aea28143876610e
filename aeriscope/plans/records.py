"""Quality of health records: mislabelled classes, and how reports grow and change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.functions.parsing import IMPACT_CLASSES, impact_class, report_day
from aeriscope.plans import sql as S
from aeriscope.plans.health import current_health_records, health_rows

#: Width of the score band of each impact class, from 0 up to 100.
BAND = 25


def health_class_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Whether each current record's impact class agrees with the band of its score."""
    rows = health_rows(spark, base).select("record_id", "updated_at", "health_impact_score", "health_impact_class")
    score = F.col("health_impact_score")
    band = F.least(F.floor(score / BAND), F.lit(len(IMPACT_CLASSES) - 1)).cast("int")
    by_score = F.when(score.between(0, 100), F.element_at(F.array(*map(F.lit, IMPACT_CLASSES)), band + 1))
    found = current_health_records(rows).select(
        "record_id", "health_impact_score", impact_class("health_impact_class").alias("impact_class"), by_score.alias("score_class")
    )
    return found.withColumn("agrees", F.col("impact_class") == F.col("score_class"))


_CLASS_SQL = "CASE lower(trim(health_impact_class)) " + " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in IMPACT_CLASSES) + " END"
HEALTH_CLASS_CONSISTENCY_SQL = f"""
SELECT *, impact_class = score_class AS agrees FROM (
  SELECT record_id, health_impact_score, {_CLASS_SQL} AS impact_class,
         CASE WHEN health_impact_score < 0 OR health_impact_score > 100 THEN NULL WHEN health_impact_score < 25 THEN 'Low'
              WHEN health_impact_score < 50 THEN 'Moderate' WHEN health_impact_score < 75 THEN 'High'
              WHEN health_impact_score <= 100 THEN 'Very High' END AS score_class
  FROM {S.LATEST_HEALTH_SQL})
"""


def case_reporting_triangle(spark: SparkSession, base: str) -> DataFrame:
    """Respiratory cases of each day as they were known on every day with an update.

    A record's version adds its cases from the day it was updated on and takes
    them off again when the next version comes. Running sums over these changes
    give what was known; only the last version of a day counts.
    """
    rows = health_rows(spark, base).select(
        "record_id", "updated_at", report_day("report_date").alias("report_day"), "respiratory_cases", F.to_date("updated_at").alias("known_on")
    )
    versions = rows.groupBy("record_id", "known_on").agg(F.max(F.struct("updated_at", "report_day", "respiratory_cases")).alias("last"))
    until = F.lead("known_on").over(Window.partitionBy("record_id").orderBy("known_on"))
    versions = versions.select("known_on", until.alias("until"), "last.report_day", F.coalesce("last.respiratory_cases", F.lit(0)).alias("cases"))
    step = lambda day, sign: F.struct(F.col(day).alias("known_on"), F.lit(sign).alias("records"), (sign * F.col("cases")).alias("cases"))
    changes = versions.select("report_day", F.inline(F.array(step("known_on", 1), step("until", -1)))).filter("known_on IS NOT NULL")
    updated = rows.select("report_day", "known_on", F.lit(0).alias("records"), F.lit(0).alias("cases"), F.lit(True).alias("shown"))
    daily = changes.withColumn("shown", F.lit(False)).unionByName(updated).filter("report_day IS NOT NULL")
    daily = daily.groupBy("report_day", "known_on").agg(F.sum("records").alias("records"), F.sum("cases").alias("cases"), F.max("shown").alias("shown"))
    whole = Window.partitionBy("report_day")
    upto = whole.orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "report_day",
        "known_on",
        F.date_diff("known_on", "report_day").alias("delay_days"),
        F.sum("records").over(upto).alias("records"),
        F.sum("cases").over(upto).alias("respiratory_cases"),
        F.sum("cases").over(whole).alias("final_cases"),
        "shown",
    ).filter("shown").drop("shown")


CASE_REPORTING_TRIANGLE_SQL = f"""
WITH r AS (SELECT DISTINCT record_id, updated_at, {S.report_day_sql('report_date')} AS report_day, respiratory_cases AS c,
                  CAST(updated_at AS DATE) AS known_on FROM health_records),
v AS (SELECT *, CAST(lead(updated_at) OVER (PARTITION BY record_id ORDER BY updated_at) AS DATE) AS until FROM r),
k AS (SELECT DISTINCT report_day, known_on FROM r WHERE report_day IS NOT NULL)
SELECT k.report_day, k.known_on, CAST(k.known_on - k.report_day AS INT) AS delay_days,
       count(*) FILTER (WHERE v.known_on <= k.known_on AND (until IS NULL OR until > k.known_on)) AS records,
       CAST(coalesce(sum(c) FILTER (WHERE v.known_on <= k.known_on AND (until IS NULL OR until > k.known_on)), 0) AS BIGINT) AS respiratory_cases,
       CAST(coalesce(sum(c) FILTER (WHERE until IS NULL), 0) AS BIGINT) AS final_cases
FROM k JOIN v ON v.report_day = k.report_day GROUP BY 1, 2
"""

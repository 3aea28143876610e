"""What to expect from conditions: forecasts and estimates by least squares.

Respiratory cases follow from the day's air and weather, a building's energy use
from its temperature, humidity and occupancy, and carbon monoxide from the other
measures of the same reading. Each model is fitted from sums over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.functions.parsing import report_day
from aeriscope.operators import comoments
from aeriscope.operators.regression import coefficients, fitted, regression_pairs, with_missing_flags
from aeriscope.plans.energy import energy_rows, with_kwh
from aeriscope.plans.health import PREDICTORS, current_health_records, health_rows
from aeriscope.plans.sensor import MEASURES, sensor_rows
from aeriscope.storage import new_table_path, read_table, write_table

CUTOFF = "2024-10-01"
BUILDING_FACTORS = ("temperature_c", "humidity_pct", "occupancy_count")
#: Devices are split into this many parts; each is estimated from the others.
FOLDS = 5


def _finite(c: str) -> Column:
    value = F.col(c).cast("double")
    return F.when(~F.isnan(value), value)


def _means(df: DataFrame, cols) -> dict[str, float]:
    found = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: found[c] or 0.0 for c in cols}


def respiratory_risk_forecast(spark: SparkSession, base: str, cutoff: str = CUTOFF) -> DataFrame:
    """Respiratory cases of the records from ``cutoff`` on, forecast from air and weather.

    The model learns from the current version of each earlier record. A missing
    predictor counts as its mean, at a level of its own. There are no forecasts
    if nothing precedes ``cutoff``.
    """
    rows = health_rows(spark, base).select("record_id", "updated_at", "report_date", "respiratory_cases", *PREDICTORS)
    rows = current_health_records(rows).select(
        "record_id", report_day("report_date").alias("report_day"), "respiratory_cases", *[_finite(c).alias(c) for c in PREDICTORS]
    )
    rows = rows.filter("report_day IS NOT NULL AND respiratory_cases IS NOT NULL")
    rows = write_table(rows, new_table_path(spark, "respiratory-cases"))
    past = F.col("report_day") < F.lit(cutoff).cast("date")
    rows, predictors = with_missing_flags(rows, PREDICTORS, _means(rows.filter(past), PREDICTORS))
    states = comoments.pair_states(rows.filter(past), regression_pairs(predictors, "respiratory_cases"))
    model = coefficients(comoments.merged_states(states, ["pair"]).withColumn("model", F.lit(1)), len(predictors), ["model"])
    later = rows.filter(~past).withColumn("model", F.lit(1)).join(F.broadcast(model), "model")
    return later.select(
        "record_id",
        "report_day",
        F.col("respiratory_cases").alias("actual_cases"),
        F.greatest(F.lit(0.0), fitted(predictors)).alias("predicted_cases"),
    )


def energy_vs_expected(spark: SparkSession, base: str) -> DataFrame:
    """Mean energy use of each building against what its type and conditions explain.

    Exactly repeated meter rows count once; rows that lack kWh, a factor or a
    known building type are left out.
    """
    types = read_table(spark, base, "buildings").select("building_id", "building_type").filter("building_type IS NOT NULL")
    rows = with_kwh(energy_rows(spark, base).distinct()).select("building_id", "kwh", *[_finite(c).alias(c) for c in BUILDING_FACTORS])
    rows = write_table(rows.dropna().join(types, "building_id"), new_table_path(spark, "building-hours"))
    states = comoments.pair_states(rows, regression_pairs(BUILDING_FACTORS, "kwh"), ["building_type"])
    models = coefficients(comoments.merged_states(states, ["building_type", "pair"]), len(BUILDING_FACTORS), ["building_type"])
    # The mean of fitted values is the fitted value of the means.
    buildings = rows.groupBy("building_id", "building_type").agg(
        F.count("kwh").alias("readings"), F.avg("kwh").alias("mean_kwh"), *[F.avg(c).alias(c) for c in BUILDING_FACTORS]
    )
    found = buildings.join(models, "building_type").withColumn("expected_kwh", fitted(BUILDING_FACTORS))
    ratio = F.when(F.col("expected_kwh") > 0, F.col("mean_kwh") / F.col("expected_kwh")).alias("ratio")
    return found.select("building_id", "building_type", "readings", "mean_kwh", "expected_kwh", ratio)


def co_from_other_measures(spark: SparkSession, base: str) -> DataFrame:
    """Carbon monoxide of every reading, estimated from its other measures.

    Devices fall into five parts. A device is estimated by a model of the other
    parts, so its own carbon monoxide values never shape its estimates. There is
    no estimate where all other measures are missing.
    """
    others = [m for m in MEASURES if m != "co_gt"]
    valid = [F.when(~F.isnan(m), sentinel_to_null(m)).alias(m) for m in MEASURES]
    rows = sensor_rows(spark, base).select("reading_id", F.pmod(F.xxhash64("device_id"), F.lit(FOLDS)).alias("part"), *valid)
    known = F.coalesce(*others).isNotNull().alias("known")
    rows, predictors = with_missing_flags(rows.select("*", known), others, _means(rows, others))
    pairs = regression_pairs(predictors, "co_gt")
    states = comoments.pair_states(rows.filter("known AND co_gt IS NOT NULL"), pairs, ["part"])
    states = write_table(comoments.merged_states(states, ["part", "pair"]), new_table_path(spark, "measure-states"))
    # The model of a part merges the states of all others.
    rest = states.withColumn("for", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).filter("for != part")
    rest = rest.drop("part").withColumnRenamed("for", "part")
    models = coefficients(comoments.merged_states(rest, ["part", "pair"]), len(predictors), ["part"])
    estimate = F.when(F.col("known"), F.greatest(F.lit(0.0), fitted(predictors)))
    return rows.join(F.broadcast(models.withColumn("part", F.col("part").cast("long"))), "part", "left").select(
        "reading_id", "co_gt", estimate.alias("co_estimate")
    )

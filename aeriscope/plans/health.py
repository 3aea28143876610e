"""Health-impact analyses over ``health_records``.

Records are re-exported over time: exact repeats and later corrections of
the same ``record_id`` (a newer ``updated_at``). Profiles and statistics
below use every row as exported unless they say they use the current
version of each record (``current_health_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.functions.labels import correlation_level
from aeriscope.functions.numeric import round_half_even
from aeriscope.functions.parsing import IMPACT_CLASSES, impact_class, impact_class_order, report_day
from aeriscope.operators import distribution, merge, profile, stats
from aeriscope.plans import sql as S
from aeriscope.storage import new_table_path, read_table, write_table

PREDICTORS = ("aqi", "pm10", "pm2_5", "no2", "so2", "o3", "temperature", "humidity", "wind_speed")
OUTCOMES = ("respiratory_cases", "cardiovascular_cases", "hospital_admissions", "health_impact_score")
NUMERIC = PREDICTORS + OUTCOMES[:3] + ("health_impact_score",)
# Column order and SQL types of the health table.
HEALTH_SCHEMA = (
    ("record_id", "bigint"),
    ("report_date", "string"),
    ("station_id", "string"),
    ("aqi", "double"),
    ("pm10", "double"),
    ("pm2_5", "double"),
    ("no2", "double"),
    ("so2", "double"),
    ("o3", "double"),
    ("temperature", "double"),
    ("humidity", "double"),
    ("wind_speed", "double"),
    ("respiratory_cases", "bigint"),
    ("cardiovascular_cases", "bigint"),
    ("hospital_admissions", "bigint"),
    ("health_impact_score", "double"),
    ("health_impact_class", "string"),
    ("updated_at", "timestamp_ntz"),
)
TREND_FITS = (("aqi", "respiratory_cases"), ("aqi", "health_impact_score"), ("pm2_5", "respiratory_cases"))


def health_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "health_records")


def current_health_records(df: DataFrame) -> DataFrame:
    """The newest version of each record (exact repeats collapse)."""
    return merge.latest_versions(df, "record_id", "updated_at").drop("versions")


# ---------------------------------------------------------------- profiles


def columns_with_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the health table holding at least one null, with counts."""
    return profile.columns_with_nulls(health_rows(spark, base))


COLUMNS_WITH_NULLS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM health_records"
        for c, _ in HEALTH_SCHEMA
    )
    + "\n) WHERE nulls > 0"
)


def describe_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every numeric health column but record_id."""
    return profile.describe_by_column(health_rows(spark, base), NUMERIC)


DESCRIBE_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM health_records"
    for c in NUMERIC
)


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every health column: counts, numeric and text statistics."""
    return profile.dataset_overview(health_rows(spark, base))


def _overview_sql() -> str:
    parts = []
    for pos, (c, t) in enumerate(HEALTH_SCHEMA):
        num = t in ("bigint", "double")
        txt = t == "string"
        std = f"stddev_samp(CAST({c} - (SELECT min({c}) FROM health_records) AS DOUBLE))" if t == "bigint" else (
            f"stddev_samp({c})"
        )
        n = (
            f"avg({c}), {std}, CAST(min({c}) AS DOUBLE), quantile_cont({c}, 0.25), "
            f"quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE)"
            if num
            else ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
        )
        top = (
            f"count(DISTINCT {c}), (SELECT {c} FROM health_records WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1), (SELECT count(*) FROM health_records WHERE {c} IS NOT NULL "
            f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
            if txt
            else "CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT {pos} AS position, '{c}' AS column, '{t}' AS data_type, count({c}) AS non_null, "
            f"count(*) - count({c}) AS nulls, {n}, {top} FROM health_records"
        )
    cols = (
        'position, "column", data_type, non_null, nulls, mean, std, min, p25, p50, p75, max, '
        '"distinct", top, top_count'
    )
    return f"SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + f"\n) AS t({cols})"


DATASET_OVERVIEW_SQL = _overview_sql()


def value_counts_health_class(spark: SparkSession, base: str) -> DataFrame:
    """Rows per impact class value exactly as written, largest first."""
    return profile.value_counts(health_rows(spark, base), "health_impact_class")


VALUE_COUNTS_HEALTH_CLASS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, health_impact_class) AS INT) AS rank,
       health_impact_class, count(*) AS count
FROM health_records WHERE health_impact_class IS NOT NULL GROUP BY health_impact_class
"""


# ---------------------------------------------------------------- correlations and fits


def cross_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of every predictor with every outcome; pairs with null r absent."""
    pairs = [(p, o) for p in PREDICTORS for o in OUTCOMES]
    fits = stats.pair_moments(health_rows(spark, base), pairs, names=("predictor", "outcome"))
    fits = fits.withColumn("r", stats.moments_r())
    return fits.filter(F.col("r").isNotNull()).select("predictor", "outcome", "n", "r")


CROSS_CORRELATION_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{p}' AS predictor, '{o}' AS outcome, regr_count({o}, {p}) AS n, {S.pearson_sql(p, o)} AS r "
        "FROM health_records"
        for p in PREDICTORS
        for o in OUTCOMES
    )
    + "\n) WHERE r IS NOT NULL"
)


def health_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Long Pearson matrix of the thirteen numeric health measures (169 rows)."""
    return stats.correlation_matrix(health_rows(spark, base), NUMERIC)


HEALTH_CORRELATION_MATRIX_SQL = S.matrix_sql("health_records", NUMERIC)


def ols_trendline(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares lines of outcomes on air quality: n, slope, intercept, r2."""
    fits = stats.pair_fits(health_rows(spark, base), TREND_FITS)
    return fits.select("x", "y", "n", "slope", "intercept", "r2")


OLS_TRENDLINE_SQL = "\nUNION ALL\n".join(
    f"SELECT x, y, n, slope, intercept, r2 FROM (SELECT '{x}' AS x, '{y}' AS y, {S.fit_sql(x, y)} FROM health_records)"
    for x, y in TREND_FITS
)


def ols_fitted_values(spark: SparkSession, base: str) -> DataFrame:
    """Fitted impact score and residual of every row on the AQI trend line."""
    return stats.fitted_values(
        health_rows(spark, base),
        "aqi",
        "health_impact_score",
        keep=("record_id", "updated_at", "aqi", "health_impact_score"),
    )


OLS_FITTED_VALUES_SQL = f"""
WITH r AS (SELECT * FROM health_records WHERE aqi IS NOT NULL AND health_impact_score IS NOT NULL),
l AS (SELECT slope, intercept FROM (SELECT {S.fit_sql('aqi', 'health_impact_score')} FROM r))
SELECT record_id, updated_at, aqi, health_impact_score, intercept + slope * aqi AS fitted,
       health_impact_score - (intercept + slope * aqi) AS residual
FROM r, l
"""


def regression_band(spark: SparkSession, base: str) -> DataFrame:
    """Impact score on AQI: fitted line and 95% band at 100 points across AQI."""
    return stats.confidence_band(health_rows(spark, base), "aqi", "health_impact_score", points=100)


REGRESSION_BAND_SQL = """
WITH r AS (SELECT aqi AS x, health_impact_score AS y FROM health_records
           WHERE aqi IS NOT NULL AND health_impact_score IS NOT NULL),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, min(x) AS lo, max(x) AS hi FROM r),
g AS (SELECT CAST(i AS INT) AS point, lo + i * ((hi - lo) / 99.0) AS x, * EXCLUDE (lo, hi)
      FROM s, range(100) AS t(i) WHERE n >= 3 AND hi > lo),
f AS (SELECT point, x, my + (sxy / sxx) * (x - mx) AS fitted,
             1.959963984540054 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0))
               * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS half FROM g)
SELECT point, x, fitted, fitted - half AS lower, fitted + half AS upper FROM f
"""


def pair_report(spark: SparkSession, base: str) -> DataFrame:
    """n, r, r to 2 places, slope, intercept and a three-level label for AQI
    against the impact score."""
    fit = stats.pair_fits(health_rows(spark, base), [("aqi", "health_impact_score")])
    defined = F.col("r").isNotNull()
    return fit.select(
        "n",
        "r",
        round_half_even("r", 2).alias("r_2dp"),
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept")).alias("intercept"),
        correlation_level("r").alias("label"),
    )


PAIR_REPORT_SQL = f"""
SELECT n, r, round_even(r, 2) AS r_2dp, CASE WHEN r IS NOT NULL THEN slope END AS slope,
       CASE WHEN r IS NOT NULL THEN intercept END AS intercept,
       CASE WHEN abs(r) > 0.7 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate'
            WHEN r IS NOT NULL THEN 'weak or none' END AS label
FROM (SELECT {S.fit_sql('aqi', 'health_impact_score')} FROM health_records)
"""


# ---------------------------------------------------------------- distributions


def histogram_auto(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of AQI with an automatically chosen number of equal bins."""
    return distribution.histogram_auto(health_rows(spark, base), "aqi")


HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT aqi AS v FROM health_records WHERE aqi IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
k AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / least((hi - lo) / (log2(n) + 1),
             greatest(2 * iqr * pow(n, -1.0 / 3), (hi - lo) / (2 * sqrt(n))))) AS BIGINT) END AS k FROM s WHERE n > 0),
b AS (SELECT CAST(i AS INT) AS bin, CASE WHEN hi = lo THEN lo ELSE lo + i * ((hi - lo) / k) END AS lower,
             CASE WHEN hi = lo THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS upper,
             i = k - 1 AS last, hi = lo AS single FROM k, range(k) AS t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE b.single OR (v >= b.lower AND (v < b.upper OR (b.last AND v <= b.upper)))) AS count
FROM b
"""


def kde(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of AQI at 200 points across its range."""
    return distribution.kde(health_rows(spark, base), "aqi", points=200)


KDE_SQL = """
WITH v AS (SELECT aqi AS v FROM health_records WHERE aqi IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(i AS INT) AS point, lo + i * ((hi - lo) / 199) AS x, n, sd * pow(n, -0.2) AS h
      FROM s, range(200) AS t(i) WHERE n >= 2 AND hi > lo)
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h
"""


def aqi_box_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of AQI per impact class as written, in natural order."""
    boxes = distribution.box_stats(health_rows(spark, base), "aqi", ["health_impact_class"])
    known = impact_class_order("health_impact_class")
    other = F.dense_rank().over(Window.orderBy(F.when(known.isNull(), F.col("health_impact_class")).asc_nulls_last()))
    ordered = boxes.withColumn(
        "class_order",
        F.coalesce(known, (other + F.lit(len(IMPACT_CLASSES))).cast("int")),
    )
    return ordered.select(
        "health_impact_class",
        F.col("class_order").cast("int").alias("class_order"),
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def _box_sql(source: str, key: str, value: str) -> str:
    return f"""
WITH r AS (SELECT {key} AS k, {value} AS v FROM {source} WHERE {key} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT k, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY k),
w AS (SELECT q.k, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
             count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
      FROM r JOIN q ON r.k = q.k GROUP BY q.k)
SELECT q.k AS {key}, n, q1, median, q3, lower_whisker, upper_whisker, outliers FROM q JOIN w ON q.k = w.k
"""


AQI_BOX_BY_CLASS_SQL = f"""
WITH b AS ({_box_sql('health_records', 'health_impact_class', 'aqi')}),
o AS (SELECT *, CASE health_impact_class WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3
                 WHEN 'Very High' THEN 4 END AS known FROM b)
SELECT health_impact_class,
       CAST(coalesce(known, 4 + dense_rank() OVER (ORDER BY CASE WHEN known IS NULL THEN health_impact_class END NULLS LAST)) AS INT)
         AS class_order,
       n, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM o
"""


# ---------------------------------------------------------------- validation


def validated_health(df: DataFrame) -> DataFrame:
    day = report_day("report_date")
    cls = impact_class("health_impact_class")
    return df.select(
        "record_id",
        "updated_at",
        day.alias("report_day"),
        cls.alias("impact_class"),
        (day.isNotNull() & cls.isNotNull()).alias("valid"),
    )


def validate_health_records(spark: SparkSession, base: str) -> DataFrame:
    """Parsed report day and canonical impact class of every row, with a flag.

    Rows that fail either are written to a quarantine table
    (``health_quarantine``) together with their raw columns.
    """
    raw = health_rows(spark, base)
    day = report_day("report_date")
    cls = impact_class("health_impact_class")
    checked = raw.withColumn("report_day", day).withColumn("impact_class", cls).withColumn(
        "valid", F.col("report_day").isNotNull() & F.col("impact_class").isNotNull()
    )
    written = write_table(checked, new_table_path(spark, "health_checked"))
    write_table(written.filter(~F.col("valid")), new_table_path(spark, "health_quarantine"))
    return written.select("record_id", "updated_at", "report_day", "impact_class", "valid")


VALIDATE_HEALTH_RECORDS_SQL = f"""
SELECT record_id, updated_at, report_day, impact_class, report_day IS NOT NULL AND impact_class IS NOT NULL AS valid
FROM (SELECT record_id, updated_at, {S.report_day_sql('report_date')} AS report_day,
             CASE lower(trim(health_impact_class)) WHEN 'low' THEN 'Low' WHEN 'moderate' THEN 'Moderate'
                  WHEN 'high' THEN 'High' WHEN 'very high' THEN 'Very High' END AS impact_class
      FROM health_records)
"""


# ---------------------------------------------------------------- merging re-exports


def merge_health_batches(spark: SparkSession, root: str, batches) -> DataFrame:
    """Merge delivered batches of health records into the store under ``root``
    and return the current table: the newest version of each record and its
    number of distinct versions. Batches may come in any order and repeat."""
    store = merge.VersionStore(spark, root, "record_id", "updated_at")
    for batch in batches:
        store.merge(batch)
    return store.current()


# ---------------------------------------------------------------- report


def health_impact_report(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The health report's parts: trend lines, AQI boxes by class, AQI
    distribution, correlations of the numeric measures, class counts and
    per-column summaries."""
    return {
        "trend_lines": ols_trendline(spark, base),
        "aqi_boxes": aqi_box_by_class(spark, base),
        "aqi_histogram": histogram_auto(spark, base),
        "aqi_density": kde(spark, base),
        "correlations": health_correlation_matrix(spark, base),
        "class_counts": value_counts_health_class(spark, base),
        "summary": describe_by_column(spark, base),
    }

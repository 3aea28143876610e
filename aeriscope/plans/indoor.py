"""Correlations of the indoor air measures and the derived daily indices.

``daily_health_indices`` averages the cleaned measures per calendar day and
derives three indices from the first three measures, min-max scaled and
with reproducible Gaussian noise. The indices are invented from the
measures, so their correlation with those measures exists by construction;
they illustrate the ranking, not a health finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.labels import correlation_direction, correlation_strength
from aeriscope.functions.numeric import gaussian_noise, round_half_even, row_mean, sentinel_to_null
from aeriscope.operators import ranking, resample, stats
from aeriscope.plans import sql as S
from aeriscope.plans.sensor import MEASURES, clean_sensor_readings, sensor_rows
from aeriscope.storage import input_version, materialize, read_table

# Noise seed of the derived indices.
SEED = 42
# Derived indices: name, source measure, scale and noise standard deviation.
INDICES = (
    ("respiratory_symptoms", "co_gt", 100.0, 5.0),
    ("headache_index", "c6h6_gt", 80.0, 8.0),
    ("cardiovascular_index", "nox_gt", 90.0, 10.0),
)
OVERALL = "overall_health_index"
OUTCOMES = tuple(name for name, _, _, _ in INDICES) + (OVERALL,)


def pearson(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of raw CO and NOx over rows where both are valid."""
    raw = sensor_rows(spark, base).select(
        sentinel_to_null("co_gt").alias("co_gt"), sentinel_to_null("nox_gt").alias("nox_gt")
    )
    return stats.pair_fits(raw, [("co_gt", "nox_gt")]).select("n", "r")


PEARSON_SQL = f"""
SELECT regr_count(y, x) AS n, {S.pearson_sql('x', 'y')} AS r
FROM (SELECT {S.nullif_failure('co_gt')} AS x, {S.nullif_failure('nox_gt')} AS y FROM sensor_readings)
"""


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Long Pearson matrix of the seven cleaned measures (49 ordered pairs)."""
    return stats.correlation_matrix(clean_sensor_readings(spark, base), MEASURES)


CORRELATION_MATRIX_SQL = f"WITH c AS ({S.CLEAN_SENSOR_SQL})\n" + S.matrix_sql("c", MEASURES)


def correlation_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of every unordered pair of cleaned measures, per station."""
    return stats.correlation_matrix(clean_sensor_readings(spark, base), MEASURES, by=["station_id"], ordered=False)


CORRELATION_BY_STATION_SQL = f"WITH c AS ({S.CLEAN_SENSOR_SQL})\n" + S.matrix_sql(
    "c", MEASURES, by="station_id", ordered=False
)


def daily_indices(clean_rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Daily means of the seven measures (days with any missing mean dropped)
    plus the derived indices and their row mean (lazy)."""
    daily = resample.resample(clean_rows, "ts", MEASURES, unit="day", fill_empty=False).drop("readings")
    complete = daily
    for m in MEASURES:
        complete = complete.filter(F.col(m).isNotNull())
    bounds = complete.agg(
        *[F.min(m).alias(f"_lo_{m}") for _, m, _, _ in INDICES],
        *[F.max(m).alias(f"_hi_{m}") for _, m, _, _ in INDICES],
    )
    day_text = F.date_format("day", "yyyy-MM-dd")
    out = complete.crossJoin(F.broadcast(bounds))
    cols = []
    for k, (name, m, scale, sigma) in enumerate(INDICES, start=1):
        lo, hi = F.col(f"_lo_{m}"), F.col(f"_hi_{m}")
        norm = F.when(hi > lo, (F.col(m) - lo) / (hi - lo))
        cols.append((norm * F.lit(scale) + F.lit(sigma) * gaussian_noise(seed, day_text, k)).alias(name))
    out = out.select("day", *MEASURES, *cols)
    return out.withColumn(OVERALL, row_mean([name for name, _, _, _ in INDICES]))


def daily_health_indices(spark: SparkSession, base: str) -> DataFrame:
    """The daily table of measures and derived indices, written once as a table."""
    key = f"{base}@{input_version(read_table(spark, base, 'sensor_readings'))}"
    return materialize(spark, "daily_health_indices", key, lambda: daily_indices(clean_sensor_readings(spark, base)))


def _noise_sql(k: int) -> str:
    h = f"md5('{SEED}|' || strftime(day, '%Y-%m-%d') || '|{k}')"
    u = f"((CAST('0x' || substr({h}, 1, 8) AS UBIGINT) + 0.5) / 4294967296.0)"
    v = f"((CAST('0x' || substr({h}, 9, 8) AS UBIGINT) + 0.5) / 4294967296.0)"
    return f"(sqrt(-2.0 * ln({u})) * cos(2.0 * pi() * {v}))"


def _daily_sql() -> str:
    means = ", ".join(f"avg({m}) AS {m}" for m in MEASURES)
    complete = " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
    bounds = ", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}" for _, m, _, _ in INDICES)
    idx = []
    for k, (name, m, scale, sigma) in enumerate(INDICES, start=1):
        norm = f"(CASE WHEN hi_{m} > lo_{m} THEN ({m} - lo_{m}) / (hi_{m} - lo_{m}) END)"
        idx.append(f"{norm} * {scale} + {sigma} * {_noise_sql(k)} AS {name}")
    names = [n for n, _, _, _ in INDICES]
    total = " + ".join(f"coalesce({n}, 0)" for n in names)
    count = " + ".join(f"CAST({n} IS NOT NULL AS INT)" for n in names)
    return f"""
WITH c AS ({S.CLEAN_SENSOR_SQL}),
d AS (SELECT CAST(ts AS DATE) AS day, {means} FROM c GROUP BY 1),
k AS (SELECT * FROM d WHERE {complete}),
b AS (SELECT {bounds} FROM k),
i AS (SELECT day, {', '.join(MEASURES)}, {', '.join(idx)} FROM k, b)
SELECT *, CASE WHEN {count} > 0 THEN ({total}) / ({count}) END AS {OVERALL} FROM i
"""


DAILY_HEALTH_INDICES_SQL = _daily_sql()


def measure_index_pairs(daily: DataFrame) -> DataFrame:
    """Fit of every outcome index on every measure over the daily rows, with
    the order of the predictor and the outcome; pairs with null r dropped."""
    pairs = [(m, o) for m in MEASURES for o in OUTCOMES]
    fits = stats.pair_fits(daily, pairs, names=("predictor", "outcome")).filter(F.col("r").isNotNull())
    return fits.withColumn("_pi", ranking.order_position(MEASURES, F.col("predictor"))).withColumn(
        "_oi", ranking.order_position(OUTCOMES, F.col("outcome"))
    )


def _pair_order():
    return [ranking.rounded_abs(F.col("r")).desc(), F.col("_pi"), F.col("_oi")]


def strongest_drivers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five measure-index pairs with the largest |r|, labelled, with their lines."""
    pairs = measure_index_pairs(daily_health_indices(spark, base))
    top = ranking.top_k(pairs, _pair_order(), k)
    return top.select(
        "rank",
        "predictor",
        "outcome",
        "n",
        "r",
        correlation_strength("r").alias("strength"),
        correlation_direction("r").alias("direction"),
        "slope",
        "intercept",
        "r2",
    )


def rank_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Every measure-index pair ranked by |r| with labels and r to 2 places."""
    pairs = measure_index_pairs(daily_health_indices(spark, base))
    ranked = ranking.rank_all(pairs, _pair_order())
    return ranked.select(
        "rank",
        "predictor",
        "outcome",
        "n",
        "r",
        round_half_even("r", 2).alias("r_2dp"),
        correlation_strength("r").alias("strength"),
        correlation_direction("r").alias("direction"),
    )


def _pairs_sql() -> str:
    parts = []
    for pi, m in enumerate(MEASURES, start=1):
        for oi, o in enumerate(OUTCOMES, start=1):
            parts.append(
                f"SELECT '{m}' AS predictor, '{o}' AS outcome, {pi} AS pi, {oi} AS oi, {S.fit_sql(m, o)} FROM daily"
            )
    return "\nUNION ALL\n".join(parts)


_STRENGTH_SQL = """CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.4 THEN 'moderate'
     WHEN abs(r) >= 0.2 THEN 'weak' ELSE 'very weak' END"""
_RANKED_PAIRS_SQL = f"""
WITH daily AS ({DAILY_HEALTH_INDICES_SQL}),
p AS ({_pairs_sql()}),
q AS (SELECT *, CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC, pi, oi) AS INT) AS rank FROM p WHERE r IS NOT NULL)
"""

STRONGEST_DRIVERS_SQL = (
    _RANKED_PAIRS_SQL
    + f"""SELECT rank, predictor, outcome, n, r, {_STRENGTH_SQL} AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction, slope, intercept, r2
FROM q WHERE rank <= 5"""
)

RANK_CORRELATIONS_SQL = (
    _RANKED_PAIRS_SQL
    + f"""SELECT rank, predictor, outcome, n, r, round_even(r, 2) AS r_2dp, {_STRENGTH_SQL} AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM q"""
)

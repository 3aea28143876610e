"""DuckDB fragments shared by the plans' SQL statements of their results.

Each plan states what it returns as plain SQL over the input tables
(registered as views under their table names), used to test the Spark
plans. These fragments are the SQL spelling of the column rules in
``aeriscope.functions``.
"""

from __future__ import annotations

SENSOR_MEASURES = ("co_gt", "c6h6_gt", "nox_gt", "no2_gt", "pt08_s5_o3", "temp_c", "rh")

_RT_PATTERN = (
    "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2})"
    "(?:[.]([0-9]{2})[.]([0-9]{2})|:([0-9]{2}):([0-9]{2}))$"
)
_RT_TEXT = "(date_text || ' ' || time_text)"


def _rt_part(i: int) -> str:
    return f"regexp_extract({_RT_TEXT}, '{_RT_PATTERN}', {i})"


# Reading time of a logger row (see aeriscope.functions.parsing.reading_time).
READING_TIME_SQL = f"""CASE WHEN regexp_full_match({_RT_TEXT}, '{_RT_PATTERN}')
 AND TRY_CAST({_rt_part(4)} AS INT) <= 23
 AND TRY_CAST({_rt_part(5)} || {_rt_part(7)} AS INT) <= 59
 AND TRY_CAST({_rt_part(6)} || {_rt_part(8)} AS INT) <= 59
THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
   TRY_CAST({_rt_part(3)} AS INT), TRY_CAST({_rt_part(2)} AS INT), TRY_CAST({_rt_part(1)} AS INT),
   TRY_CAST({_rt_part(4)} AS INT), TRY_CAST({_rt_part(5)} || {_rt_part(7)} AS INT),
   TRY_CAST({_rt_part(6)} || {_rt_part(8)} AS INT)), '%Y-%m-%d %H:%M:%S') END"""

# Plain decimal text to double (see aeriscope.functions.numeric.plain_decimal).
_DEC = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def plain_decimal_sql(expr: str) -> str:
    t = f"trim({expr})"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_DEC}') AND isfinite({v}) THEN {v} END)"


def report_day_sql(expr: str) -> str:
    """Health report date: yyyy-mm-dd or yyyy/mm/dd with a real date, else null."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"OR regexp_full_match({expr}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(replace({expr}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


def nullif_failure(col: str) -> str:
    return f"(CASE WHEN {col} <> -200 THEN {col} END)"


# Health records reduced to the newest version of each record.
LATEST_HEALTH_SQL = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) AS _rn
  FROM health_records) WHERE _rn = 1)"""


def interpolated_sql(source: str, cols, order_col: str, by: str, keep: str) -> str:
    """SQL that fills nulls of ``cols`` by linear interpolation over row position."""
    nb = []
    fill = []
    for c in cols:
        nb.append(
            f"last_value(CASE WHEN {c} IS NOT NULL THEN _p END IGNORE NULLS) OVER w_prev AS {c}_p0, "
            f"last_value({c} IGNORE NULLS) OVER w_prev AS {c}_v0, "
            f"first_value(CASE WHEN {c} IS NOT NULL THEN _p END IGNORE NULLS) OVER w_next AS {c}_p1, "
            f"first_value({c} IGNORE NULLS) OVER w_next AS {c}_v1"
        )
        fill.append(
            f"CASE WHEN {c} IS NOT NULL THEN CAST({c} AS DOUBLE) WHEN {c}_v0 IS NULL THEN NULL "
            f"WHEN {c}_v1 IS NULL THEN {c}_v0 "
            f"ELSE {c}_v0 + ({c}_v1 - {c}_v0) * (_p - {c}_p0) / ({c}_p1 - {c}_p0) END AS {c}"
        )
    return f"""SELECT {keep}, {', '.join(fill)} FROM (
  SELECT *, {', '.join(nb)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order_col}) - 1 AS _p FROM {source}) AS _s
  WINDOW w_prev AS (PARTITION BY {by} ORDER BY _p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY {by} ORDER BY _p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS _n"""


_CLEAN_SOURCE = "(SELECT reading_id, device_id, station_id, ts, " + ", ".join(
    f"{nullif_failure(c)} AS {c}" for c in SENSOR_MEASURES
) + f" FROM (SELECT *, {READING_TIME_SQL} AS ts FROM sensor_readings) WHERE ts IS NOT NULL)"

# The cleaned sensor rows (see aeriscope.plans.sensor.clean_sensor_readings).
CLEAN_SENSOR_SQL = interpolated_sql(
    _CLEAN_SOURCE, SENSOR_MEASURES, "reading_id", "device_id", "reading_id, device_id, station_id, ts"
)


def spread_sql(v: str, other: str) -> str:
    """Whether ``v`` takes more than one value where ``other`` is also present."""
    return (
        f"(max(CASE WHEN {other} IS NOT NULL THEN {v} END) > min(CASE WHEN {other} IS NOT NULL THEN {v} END))"
    )


def pearson_sql(x: str, y: str) -> str:
    """Pearson r of y on x with pairwise deletion; NULL when a side is constant."""
    return (
        f"(CASE WHEN {spread_sql(x, y)} AND {spread_sql(y, x)} "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END)"
    )


def fit_sql(x: str, y: str) -> str:
    """n, r, slope, intercept and r2 of the least-squares line of y on x."""
    slope = f"(CASE WHEN {spread_sql(x, y)} THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END)"
    r = pearson_sql(x, y)
    return (
        f"regr_count({y}, {x}) AS n, {r} AS r, {slope} AS slope, "
        f"regr_avgy({y}, {x}) - {slope} * regr_avgx({y}, {x}) AS intercept, "
        f"(CASE WHEN {spread_sql(x, y)} THEN {r} * {r} END) AS r2"
    )


def matrix_sql(source: str, cols, by: str | None = None, ordered: bool = True) -> str:
    """Long correlation matrix of ``cols`` over ``source`` (a table or subquery)."""
    parts = []
    sel_by = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if not ordered and j <= i:
                continue
            if a == b:
                r = f"(CASE WHEN count({a}) >= 2 AND max({a}) > min({a}) THEN 1.0 END)"
                n = f"count({a})"
            else:
                r = pearson_sql(a, b)
                n = f"regr_count({b}, {a})"
            parts.append(f"SELECT {sel_by}'{a}' AS col_a, '{b}' AS col_b, {n} AS n, {r} AS r FROM {source}{group}")
    return "\nUNION ALL\n".join(parts)

"""Event times of a table: strict parsing, generated times, and choosing the
time source from the columns a table has."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.functions.parsing import parse_timestamp_lenient, reading_time
from aeriscope.operators.numbering import numbered

DEFAULT_START = "2023-01-01 00:00:00"


class UnparsableTimesError(ValueError):
    """Raised when strict parsing meets a value that is not a timestamp."""


def parse_timestamp_strict(df: DataFrame, col: str, name: str | None = None, dayfirst: bool = False) -> DataFrame:
    """``df`` with ``col`` parsed as timestamps; one unparsable non-null value
    fails the whole column (one counting job, a few examples in the error)."""
    name = name or col
    parsed = df.withColumn(name, parse_timestamp_lenient(F.col(quote(col)), dayfirst))
    bad = df.select(F.col(quote(col)).alias("v")).filter(
        F.col("v").isNotNull() & parse_timestamp_lenient(F.col("v"), dayfirst).isNull()
    )
    examples = [r.v for r in bad.limit(5).collect()]
    if examples:
        raise UnparsableTimesError(f"{col}: values that are not timestamps, for example {examples!r}")
    return parsed


def generate_timestamps(
    df: DataFrame,
    order_col: str,
    start: str = DEFAULT_START,
    step_hours: int = 1,
    name: str = "ts",
) -> DataFrame:
    """Row i in ``order_col`` order gets ``start`` plus i steps of ``step_hours`` hours."""
    pos = numbered(df, [F.col(quote(order_col))], "_gen_pos")
    base = F.lit(start).cast("timestamp_ntz")
    ts = F.timestamp_add("HOUR", F.col("_gen_pos") * F.lit(step_hours), base)
    return pos.withColumn(name, ts).drop("_gen_pos")


def resolve_event_time(
    df: DataFrame,
    order_col: str | None = None,
    date_col: str = "Date",
    time_col: str = "Time",
    text_cols: Sequence[str] = ("datetime", "timestamp"),
    name: str = "ts",
    source: str | None = None,
) -> DataFrame:
    """Add the event time ``name`` from the first source the table has:
    date and time text (day-first logger layout), then a datetime or
    timestamp text column (lenient parsing), else generated hourly times in
    ``order_col`` order. The choice is made once per table, not per row.
    ``source`` names an extra column that says which it was: ``date_time``, the
    text column's name or ``generated``."""

    def named(found: DataFrame, origin: str) -> DataFrame:
        return found.withColumn(source, F.lit(origin)) if source else found

    cols = set(df.columns)
    if date_col in cols and time_col in cols:
        return named(df.withColumn(name, reading_time(F.col(quote(date_col)), F.col(quote(time_col)))), "date_time")
    for c in text_cols:
        if c in cols:
            return named(df.withColumn(name, parse_timestamp_lenient(F.col(quote(c)))), c)
    if order_col is None:
        raise ValueError("no time column: give order_col to generate times in file order")
    return named(generate_timestamps(df, order_col, name=name), "generated")


def merge_exports(
    exports: Sequence[DataFrame], order_col: str, keep: Sequence[str], date_col: str = "date_text", time_col: str = "time_text"
) -> DataFrame:
    """Exports with different time columns as one series: ``keep``, time_source and ts.

    Each export chooses its own time source (see :func:`resolve_event_time`).
    Rows whose time can't be read are dropped; generated times have no gaps.
    """
    parts = [
        resolve_event_time(export, order_col, date_col, time_col, source="time_source")
        .filter("ts IS NOT NULL")
        .select(*[quote(c) for c in keep], "time_source", "ts")
        for export in exports
    ]
    return reduce(DataFrame.unionByName, parts)


def align_columns(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Put two tables side by side on their time column or other shared keys (full outer join)."""
    return left.join(right, on, "full")

"""Resampling of time series into hourly or daily buckets.

Buckets are closed on the left and labelled by their start. Means are an
aggregate per (series, bucket). Empty buckets between a series' first and last
bucket often outnumber the readings. Each series lists them from the buckets
that it has, and they are added to the means without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote


def hour_start(ts: Column | str) -> Column:
    """The zone-less start of the hour holding ``ts`` (no session time zone involved)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_of(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t)


def resample(
    df: DataFrame,
    ts: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    unit: str = "hour",
    fill_empty: bool = True,
    bucket_name: str | None = None,
) -> DataFrame:
    """Mean of each measure per series and bucket, with a reading count.

    ``unit`` is 'hour' or 'day'. Output: the ``by`` keys, the bucket (named
    ``hour`` or ``day`` unless ``bucket_name`` is given), readings (rows in the
    bucket, 0 when empty) and one mean column per measure (null when the
    bucket has no value). With ``fill_empty`` every bucket from a series'
    first to its last appears; rows with a null time are left out.
    """
    by = list(by)
    measures = list(measures)
    name = bucket_name or unit
    if unit == "hour":
        bucket = hour_start(F.col(quote(ts)))
        step = F.expr("INTERVAL 1 HOUR")
    elif unit == "day":
        bucket = day_of(F.col(quote(ts)))
        step = F.expr("INTERVAL 1 DAY")
    else:
        raise ValueError(f"unit must be 'hour' or 'day', not {unit!r}")
    data = df.filter(F.col(quote(ts)).isNotNull()).select(
        *[quote(b) for b in by],
        bucket.alias(name),
        *[F.col(quote(m)).cast("double").alias(m) for m in measures],
    )
    rows = data
    if by and unit == "hour":
        # Loggers send about a reading an hour, so combining the rows of a task first
        # would save nothing and keep every hour of every series in its memory.
        rows = data.repartition(*[quote(b) for b in by], name)
    means = rows.groupBy(*[quote(b) for b in by], name).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(quote(m)).alias(m) for m in measures],
    )
    if not fill_empty:
        return means
    held = data.groupBy(*[quote(b) for b in by]).agg(
        F.min(name).alias("_lo"), F.max(name).alias("_hi"), F.collect_set(name).alias("_held")
    )
    empty = held.select(
        *[quote(b) for b in by],
        F.explode(F.array_except(F.sequence("_lo", "_hi", step), "_held")).alias(name),
        F.lit(0).cast("long").alias("readings"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
    )
    return means.unionByName(empty)

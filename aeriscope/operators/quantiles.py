"""Exact quantiles without holding a group's values in one place.

1. Equal values of a group are counted together: one (value, count) run each.
2. The runs are sorted and their counts summed up block by block, so that every
   run knows the ranks it covers and its group's total.
3. A quantile lies at one rank or between two; the runs that cover them answer.

The plan is the same for every size. A group that holds a third of all rows is
spread over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.operators.series import DEFAULT_ROWS_PER_BLOCK, running_total


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    name: str = "q",
    midpoints: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per group of ``by``: n (non-null values) and ``name``, an array with the
    quantile of each p in ``probs`` (null when there are no values).

    Quantiles are interpolated linearly at rank p(n - 1), counted from 0. With
    ``midpoints`` each value stands for the middle of its own n-th of the range,
    so the rank is pn - 1/2, kept between the first and the last value; quartile
    boxes are often drawn that way. ``value`` is cast to double; rows with a null
    value are ignored, and groups without values are absent when ``by`` is given.
    """
    by = list(by)
    keys = [F.col(quote(b)).alias(b) for b in by]
    rows = df.select(*keys, value.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    runs = rows.groupBy(*by, "_v").agg(F.count("_v").alias("_times"))
    runs = running_total(runs, "_times", "_v", by, "_upto", "_n", rows_per_block)

    def at(rank: Column) -> Column:
        """The value that covers a rank of its group."""
        covers = (rank >= F.col("_upto") - F.col("_times")) & (rank < F.col("_upto"))
        return F.min(F.when(covers, F.col("_v")))

    found = []
    for k, p in enumerate(probs):
        rank = F.lit(float(p)) * F.col("_n") - 0.5 if midpoints else F.lit(float(p)) * (F.col("_n") - 1)
        rank = F.greatest(F.lit(0.0), F.least(rank, (F.col("_n") - 1).cast("double")))
        found += [at(F.floor(rank)).alias(f"_lo{k}"), at(F.ceil(rank)).alias(f"_hi{k}"), F.max(rank - F.floor(rank)).alias(f"_part{k}")]
    groups = runs.groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n"), *found)
    quantiles = [
        F.when(F.col(f"_lo{k}") == F.col(f"_hi{k}"), F.col(f"_lo{k}")).otherwise(
            (1 - F.col(f"_part{k}")) * F.col(f"_lo{k}") + F.col(f"_part{k}") * F.col(f"_hi{k}")
        )
        for k in range(len(probs))
    ]
    return groups.select(*by, "n", F.array(*quantiles).alias(name))

"""Dense numbers 0, 1, 2, ... over a whole table in a given order.

Spark samples the order columns and cuts the rows into ranges of about equal
row count, so sparse or clustered ids give balanced tasks. Each task sorts and
numbers its own range; the number of rows in the ranges before it is added
afterwards. No task sees all rows, and the driver sees none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeriscope.storage import new_table_path, write_table

_AT = "_row_at"
_RANGE = "_row_range"
_BEFORE = "_rows_before"


def numbered(
    df: DataFrame, order: Sequence[Column], name: str = "pos", change: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Add ``name``: how many rows come before each row in ``order``.

    Rows that are equal in ``order`` are numbered in any order and share a
    range, so the columns together should be nearly unique. The ranged rows are
    written once, as a second evaluation could cut other ranges. An empty table
    stays empty. ``change`` may work on the sorted rows of each task before they
    are written, and has to keep them all with their column ``_row_at``.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of the increasing id are the range, the lower 33 the place in it.
    ranged = ranged.withColumn(_AT, F.monotonically_increasing_id())
    written = write_table(change(ranged) if change else ranged, new_table_path(df.sparkSession, "numbered"))
    sizes = written.groupBy(F.shiftright(_AT, 33).alias(_RANGE)).agg(F.count(_AT).alias("n"))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(_RANGE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_BEFORE))
    place = F.col(_AT).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        written.withColumn(_RANGE, F.shiftright(_AT, 33))
        .join(F.broadcast(before), _RANGE)
        .withColumn(name, (place + F.col(_BEFORE)).cast("long"))
        .drop(_AT, _RANGE, _BEFORE)
    )

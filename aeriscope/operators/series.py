"""Operators over ordered series: dense positions, gap filling, running values.

Spark rows have no order, so every operator here takes an explicit order
column (unique within a series, such as an export line id) and optional
series keys ``by``. None of them puts a whole series into one task. The rows
are numbered once in the order of series and order column (see
``aeriscope.operators.numbering``) and cut into blocks of equal row count,
whatever the ids look like. Each block is processed on its own,
and a small per-block summary carries what a block needs from the blocks of
the same series before and after it. A series that holds a third of all rows
is therefore spread over many tasks, by the same plan as a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.names import quote
from aeriscope.operators.joins import join_null_safe
from aeriscope.operators.numbering import numbered

DEFAULT_ROWS_PER_BLOCK = 1 << 17

_BLK = "_blk"
_POS = "_pos"
_EARLIER = (Window.unboundedPreceding, -1)


def _blocks(df: DataFrame, order_col: str, by: Sequence[str], rows_per_block: int) -> DataFrame:
    """Add each row's number over the whole table and its block of numbers."""
    order = [F.col(quote(c)) for c in [*by, order_col]]
    return numbered(df, order, _POS).withColumn(_BLK, F.expr(f"{_POS} div {rows_per_block}"))


def dense_position(
    df: DataFrame,
    order_col: str,
    by: Sequence[str] = (),
    name: str = "pos",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name`` = number of rows of the same series with a smaller order value.

    Positions are 0, 1, 2, ... without gaps within each series (over all rows
    when ``by`` is empty).
    """
    by = list(by)
    if not by:
        return numbered(df, [F.col(quote(order_col))], name)
    rows = _blocks(df, order_col, by, rows_per_block)
    starts = rows.groupBy(*by, _BLK).agg(F.min(_POS).alias("_start"))
    starts = starts.withColumn("_start", F.min("_start").over(Window.partitionBy(*by)))
    joined = join_null_safe(rows, starts, [*by, _BLK])
    return joined.withColumn(name, F.col(_POS) - F.col("_start")).drop(_BLK, _POS, "_start")


def interpolate_linear(
    df: DataFrame,
    cols: Sequence[str],
    order_col: str,
    by: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Fill nulls in ``cols`` by linear interpolation over row position.

    Within each series (``by``) rows are placed at positions 0, 1, 2, ... in
    ``order_col`` order. A null at position p between the nearest non-null
    values v0 at p0 and v1 at p1 becomes ``v0 + (v1 - v0) * (p - p0) / (p1 - p0)``;
    after the last non-null value it repeats that value; before the first it
    stays null. Positions, not times, drive the fill, and gaps of any length
    are filled. Non-null values are kept (as doubles). No row is dropped.
    """
    by, cols = list(by), list(cols)
    keys = [*by, _BLK]
    fields = [T.StructField(f.name, T.DoubleType() if f.name in cols else f.dataType) for f in df.schema.fields]
    typed = df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in fields])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _pieces(batches, rows_per_block):
            yield from _filled(block, by, cols).to_batches()

    def filled(ranged: DataFrame) -> DataFrame:
        """Gaps inside a block are filled while its rows are sorted in one task."""
        return ranged.mapInArrow(fill, T.StructType([*ranged.schema.fields, T.StructField(_BLK, T.LongType())]))

    rows = numbered(typed, [F.col(quote(c)) for c in [*by, order_col]], _POS, filled)

    # The first and last valid points of each block's outer series, and those
    # nearest to them in other blocks. That is at most two rows a block.
    ends = []
    for i, c in enumerate(cols):
        valid = F.when(F.col(quote(c)).isNotNull(), F.col(_POS))
        ends += [F.min(valid).alias(f"_p{i}"), F.min_by(quote(c), valid).alias(f"_v{i}")]
        ends += [F.max(valid).alias(f"_q{i}"), F.max_by(quote(c), valid).alias(f"_w{i}")]
    point = lambda p, v: F.when(F.col(p).isNotNull(), F.struct(F.col(p).alias("p"), F.col(v).alias("v")))
    before = Window.partitionBy(*by).orderBy(_BLK).rowsBetween(*_EARLIER)
    after = Window.partitionBy(*by).orderBy(F.desc(_BLK)).rowsBetween(*_EARLIER)
    near = []
    for i in range(len(cols)):
        first, last = point(f"_p{i}", f"_v{i}"), point(f"_q{i}", f"_w{i}")
        later = F.last(first, ignorenulls=True).over(after)
        near += [last.alias(f"_last{i}"), F.last(last, ignorenulls=True).over(before).alias(f"_before{i}")]
        near += [F.coalesce(first, later).alias(f"_next{i}"), later.alias(f"_after{i}")]
    around = rows.filter(F.col(_BLK).isNotNull()).groupBy(*keys).agg(*ends)
    around = around.select(*[F.col(quote(k)).alias(f"_edge{n}") for n, k in enumerate(keys)], *near)
    same = [F.col(quote(k)).eqNullSafe(F.col(f"_edge{n}")) for n, k in enumerate(keys)]
    joined = rows.join(F.broadcast(around), reduce(and_, same), "left")

    def value(i: int, c: str) -> Column:
        behind = F.col(_POS) > F.col(f"_last{i}.p")
        a = F.when(behind, F.col(f"_last{i}")).otherwise(F.col(f"_before{i}"))
        b = F.when(behind, F.col(f"_after{i}")).otherwise(F.col(f"_next{i}"))
        between = a["v"] + (b["v"] - a["v"]) * (F.col(_POS) - a["p"]) / (b["p"] - a["p"])
        return F.coalesce(F.col(quote(c)), F.when(b.isNull(), a["v"]).otherwise(between)).alias(c)

    return joined.select(*[value(cols.index(f.name), f.name) if f.name in cols else F.col(quote(f.name)) for f in fields])


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of ``size`` rows; the last one may be shorter."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, size - n))
            n += held[-1].num_rows
            batch = batch.slice(held[-1].num_rows)
            if n == size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _filled(block: pa.Table, by: Sequence[str], cols: Sequence[str]) -> pa.Table:
    """Sorted rows with the gaps filled that the block alone can tell.

    Its first series may have begun before the block and its last one may go on
    after it. Their rows get the block's number, so that the rest can follow.
    """
    n = block.num_rows
    new = np.zeros(n, bool)
    new[0] = True
    for c in by:
        code = block.column(c).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new[1:] |= code[1:] != code[:-1]
    first = np.flatnonzero(new)
    series = np.cumsum(new) - 1
    last = np.append(first[1:], n) - 1
    row = np.arange(n)
    for c in cols:
        column = block.column(c).combine_chunks()
        known = column.is_valid().to_numpy(zero_copy_only=False)
        if known.all():
            continue
        value = column.fill_null(0.0).to_numpy(zero_copy_only=False).copy()
        a = np.maximum.accumulate(np.where(known, row, -1))
        b = np.minimum.accumulate(np.where(known, row, n)[::-1])[::-1]
        begun, goes_on = a >= first[series], b <= last[series]
        held, between = ~known & begun & ~goes_on & (series < series[-1]), ~known & begun & goes_on
        value[held] = value[a[held]]
        p, q = a[between], b[between]
        with np.errstate(all="ignore"):
            value[between] = value[p] + (value[q] - value[p]) * (row[between] - p) / (q - p)
        block = block.set_column(block.schema.get_field_index(c), c, pa.array(value, mask=~(known | held | between)))
    outer = (series == 0) | (series == series[-1])
    number = np.full(n, block.column("_row_at")[0].as_py())
    return block.append_column(_BLK, pa.array(number, mask=~outer))


def prior_max(
    df: DataFrame,
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    name: str = "prior_max",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name`` = the largest ``value_col`` among earlier rows of the series.

    Earlier means a smaller ``order_col``; null when there is none.
    """
    by = list(by)
    keys = [*by, _BLK]
    rows = _blocks(df, order_col, by, rows_per_block)
    carried = rows.groupBy(*keys).agg(F.max(value_col).alias("_most"))
    carried = carried.select(*keys, F.max("_most").over(Window.partitionBy(*by).orderBy(_BLK).rowsBetween(*_EARLIER)).alias("_carry"))
    own = F.max(value_col).over(Window.partitionBy(*keys).orderBy(_POS).rowsBetween(*_EARLIER))
    joined = join_null_safe(rows.withColumn("_own", own), carried, keys)
    return joined.withColumn(name, F.greatest("_own", "_carry")).drop(_BLK, _POS, "_own", "_carry")


def running_total(
    df: DataFrame,
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    name: str = "upto",
    total_name: str = "total",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the sum of ``value_col`` up to and including each row, and over its whole series."""
    by = list(by)
    keys = [*by, _BLK]
    rows = _blocks(df, order_col, by, rows_per_block)
    blocks = rows.groupBy(*keys).agg(F.sum(value_col).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy(_BLK).rowsBetween(*_EARLIER)
    blocks = blocks.select(
        *keys,
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias(total_name),
    )
    own = F.sum(value_col).over(Window.partitionBy(*keys).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0))
    joined = join_null_safe(rows.withColumn("_own", own), blocks, keys)
    return joined.withColumn(name, F.col("_own") + F.col("_carry")).drop(_BLK, _POS, "_own", "_carry")

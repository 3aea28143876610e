"""Bitmaps of fixed size that tell, during a scan, what may be worth a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _words(low: Column, values: DataFrame) -> DataFrame:
    """Rows of 64 bits, with a bit set for each value of ``low``, a long column."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(F.lit(63)).cast("int"))
    return values.groupBy(F.shiftright(low, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))


def collected(values: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bitmap over the low bits of a long column; ``bits`` is a power of two.

    Spark gathers 64 bits to a row, so that the driver gets at most bits / 64
    rows, whatever the number of values.
    """
    words = _words(F.col(column).bitwiseAND(F.lit(bits - 1)), values).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out


def holds(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set."""
    low = values & (64 * len(bitmap) - 1)
    return (bitmap[low >> 6] >> (low & 63)) & 1 > 0


def parted(rows: DataFrame, column: str, keys: DataFrame, bits: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of the keys in ``column``, and those that surely don't.

    ``keys`` has one column of the same type. Only the first rows need a join, so
    the others, mostly nearly all, aren't shuffled. Spark broadcasts at most
    bits / 64 rows, whatever the number of keys.
    """
    low = lambda c: F.xxhash64(c).bitwiseAND(F.lit(bits - 1))
    words = _words(low(F.col(keys.columns[0])), keys).select(F.col("at").alias("_at"), F.col("bits").alias("_bits"))
    marked = rows.join(F.broadcast(words), F.shiftright(low(F.col(column)), 6) == F.col("_at"), "left")
    found = F.coalesce(F.getbit("_bits", low(F.col(column)).bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 1
    return marked.filter(found).drop("_at", "_bits"), marked.filter(~found).drop("_at", "_bits")

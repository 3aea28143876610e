"""Numeric column expressions: sentinels, text-to-number, rounding, noise."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Thousands separators, decimal commas,
# hex forms, words, NaN and infinities do not match.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# The loggers' failure code.
FAILURE_CODE = -200.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: Column | str, sentinel: float = FAILURE_CODE) -> Column:
    """The value, or null where it equals the failure code."""
    c = _c(c)
    return F.when(c != F.lit(sentinel), c)


def finite_or_null(c: Column | str) -> Column:
    """The value where it is a finite double, else null (NaN and infinities)."""
    c = _c(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(math.inf)), c)


def plain_decimal(c: Column | str) -> Column:
    """Text read as a plain decimal number after trimming surrounding blanks.

    Anything that is not a plain decimal (see ``PLAIN_DECIMAL_PATTERN``) or
    that overflows to infinity gives null, never an error.
    """
    t = F.trim(_c(c))
    parsed = F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))
    return finite_or_null(parsed)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` places with halves to even, on the binary value.

    ``F.round`` rounds halves up and ``F.bround`` works on the decimal text of
    the double; scaling and ``rint`` matches NumPy's rounding.
    """
    scale = float(10**digits)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-null values among ``cols`` in each row; null if none."""
    cs = [_c(c) for c in cols]
    total = None
    count = None
    for c in cs:
        v = F.coalesce(c.cast("double"), F.lit(0.0))
        n = c.isNotNull().cast("int")
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)


def _hex8_to_double(hex_text: Column, start: int) -> Column:
    return F.conv(F.substring(hex_text, start, 8), 16, 10).cast("double")


def gaussian_noise(seed: int, key: Column, draw: int) -> Column:
    """A standard normal draw that depends only on (seed, key, draw).

    The MD5 of ``'{seed}|{key}|{draw}'`` gives two 32-bit unsigned integers
    a and b; with u = (a + 0.5) / 2^32 and v = (b + 0.5) / 2^32 the draw is
    ``sqrt(-2 ln u) cos(2 pi v)`` (Box-Muller). It is the same on any
    partitioning and in any engine that has MD5.
    """
    text = F.concat_ws("|", F.lit(str(seed)), key.cast("string"), F.lit(str(draw)))
    h = F.md5(text)
    two32 = F.lit(4294967296.0)
    u = (_hex8_to_double(h, 1) + F.lit(0.5)) / two32
    v = (_hex8_to_double(h, 9) + F.lit(0.5)) / two32
    return F.sqrt(F.lit(-2.0) * F.log(u)) * F.cos(F.lit(2.0 * math.pi) * v)

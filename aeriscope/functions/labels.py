"""Verbal labels for correlation coefficients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def correlation_strength(r: Column | str) -> Column:
    """Four levels on |r| with inclusive bounds: strong >= 0.7, moderate >= 0.4,
    weak >= 0.2, else very weak. Null r gives null."""
    a = F.abs(_c(r))
    return (
        F.when(a >= 0.7, "strong")
        .when(a >= 0.4, "moderate")
        .when(a >= 0.2, "weak")
        .when(a.isNotNull(), "very weak")
    )


def correlation_direction(r: Column | str) -> Column:
    """'positive' when r > 0, otherwise 'negative' (zero included); null r gives null."""
    r = _c(r)
    return F.when(r > 0, "positive").when(r.isNotNull(), "negative")


def correlation_level(r: Column | str) -> Column:
    """Three levels on |r| with strict bounds: strong > 0.7, moderate > 0.3,
    else 'weak or none'. Null r gives null."""
    a = F.abs(_c(r))
    return F.when(a > 0.7, "strong").when(a > 0.3, "moderate").when(a.isNotNull(), "weak or none")

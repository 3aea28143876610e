"""Column expressions shared by the operators and plans."""

from aeriscope.functions.names import quote
from aeriscope.functions.numeric import (
    finite_or_null,
    gaussian_noise,
    plain_decimal,
    round_half_even,
    row_mean,
    sentinel_to_null,
)
from aeriscope.functions.parsing import (
    impact_class,
    pollutant_code,
    reading_time,
    report_day,
)
from aeriscope.functions.labels import correlation_direction, correlation_level, correlation_strength

__all__ = [
    "quote",
    "finite_or_null",
    "gaussian_noise",
    "plain_decimal",
    "round_half_even",
    "row_mean",
    "sentinel_to_null",
    "impact_class",
    "pollutant_code",
    "reading_time",
    "report_day",
    "correlation_direction",
    "correlation_level",
    "correlation_strength",
]

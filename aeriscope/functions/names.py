"""Safe references to columns whose names hold dots, brackets or spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so that ``PM2.5`` or ``AQI Value`` resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for any column name, including ones with dots."""
    return F.col(quote(name))

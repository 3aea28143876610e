"""Parsing of the exports' date, time and category text into typed values.

All parsers are total: text that does not follow the expected layout gives
null instead of an error, so one bad line never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Logger reading time: day/month/four-digit year, a space, then hour, minute
# and second separated by '.' or by ':' (one kind per value). Day, month and
# hour may lack a leading zero; minute and second have two digits.
READING_TIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2})"
    r"(?:[.]([0-9]{2})[.]([0-9]{2})|:([0-9]{2}):([0-9]{2}))\z"
)

# Health report dates: yyyy-mm-dd or yyyy/mm/dd, two-digit month and day.
REPORT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"

# The health impact classes in their natural order.
IMPACT_CLASSES = ("Low", "Moderate", "High", "Very High")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_time(date_text: Column | str, time_text: Column | str) -> Column:
    """The zone-less reading time of a logger row, or null.

    Impossible dates (31/02, 29/02 of a common year), hours above 23, minutes
    or seconds above 59, surrounding blanks, other layouts and null parts all
    give null. One regular-expression test checks the layout of the joined
    text, which pins the date text to d/m/yyyy and the time text to three
    fields; the text is then rearranged into ISO order and cast, which
    rejects impossible dates and times.
    """
    d, t = _c(date_text), _c(time_text)
    s = F.concat(d, F.lit(" "), t)
    iso = F.concat(
        F.substring_index(d, "/", -1),
        F.lit("-"),
        F.substring_index(F.substring_index(d, "/", 2), "/", -1),
        F.lit("-"),
        F.substring_index(d, "/", 1),
        F.lit(" "),
        F.translate(t, ".", ":"),
    )
    return F.when(s.rlike(READING_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def with_reading_time(df: DataFrame, date_col: str = "date_text", time_col: str = "time_text", name: str = "ts") -> DataFrame:
    """Add the reading time as column ``name`` (see ``reading_time``)."""
    return df.withColumn(name, reading_time(date_col, time_col))


def report_day(c: Column | str) -> Column:
    """A health report date read as yyyy-mm-dd or yyyy/mm/dd; null otherwise."""
    c = _c(c)
    return F.when(
        c.rlike(REPORT_DATE_PATTERN),
        F.try_to_date(F.translate(c, "/", "-"), "yyyy-MM-dd"),
    )


def impact_class(c: Column | str) -> Column:
    """The impact class in its canonical spelling, matched case-insensitively
    after trimming; numeric codes and other text give null."""
    key = F.lower(F.trim(_c(c)))
    out = None
    for name in IMPACT_CLASSES:
        cond = key == F.lit(name.lower())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def impact_class_order(c: Column | str) -> Column:
    """1 to 4 for the exact spellings Low, Moderate, High, Very High; else null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in IMPACT_CLASSES]), _c(c)).cast("int")
    return F.when(pos > 0, pos)


def pollutant_code(c: Column | str) -> Column:
    """Pollutant name with blanks removed and upper-cased ('pm 2.5' -> 'PM2.5')."""
    return F.upper(F.regexp_replace(_c(c), " ", ""))


# Date layouts that lenient parsing rearranges into ISO order before casting.
_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(.*)$"
_DOT_DATE = r"^([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})(.*)$"


def parse_timestamp_lenient(c: Column | str, dayfirst: bool = False) -> Column:
    """A zone-less timestamp from text in any of the common layouts, or null.

    Tried in order: ISO (``yyyy-mm-dd``, optional ``T`` or space and time),
    ``yyyy/mm/dd``, ``m/d/yyyy`` (or ``d/m/yyyy`` with ``dayfirst``) and
    ``d.m.yyyy``, each with an optional time. Text is trimmed first.
    Impossible dates and times give null; nothing raises.
    """
    t = F.trim(_c(c))
    slash = "$3-$2-$1$4" if dayfirst else "$3-$1-$2$4"
    candidates = [
        t,
        F.when(t.rlike(r"^[0-9]{4}/"), F.translate(t, "/", "-")),
        F.when(t.rlike(_SLASH_DATE), F.regexp_replace(t, _SLASH_DATE, slash)),
        F.when(t.rlike(_DOT_DATE), F.regexp_replace(t, _DOT_DATE, "$3-$2-$1$4")),
    ]
    return F.coalesce(*[x.try_cast("timestamp_ntz") for x in candidates])

"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col_of, strip_ws

# Date text formats seen in customer extracts, tried in this order:
# (shape that must match the whole text, Spark datetime pattern).
MIXED_DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
]


def parse_date_strict(c, shape: str, fmt: str) -> Column:
    """Parse text as a date only when it has exactly the given shape and is a real day."""
    c = col_of(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def parse_mixed_date(c, formats=MIXED_DATE_FORMATS) -> Column:
    """Parse a trimmed text date written in any of several formats; else NULL."""
    t = strip_ws(c)
    return F.coalesce(*[parse_date_strict(t, shape, fmt) for shape, fmt in formats])


def parse_iso_date(c) -> Column:
    """A 'yyyy-MM-dd' text date, NULL when it is not one or not a real day."""
    return parse_date_strict(c, r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")


def date_key(c) -> Column:
    """Integer key yyyyMMdd of a date or timestamp."""
    c = col_of(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(c) -> Column:
    """Integer key 100*hour + minute of a timestamp."""
    c = col_of(c)
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def month_text(c) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def iso_utc_to_ntz(c) -> Column:
    """ISO-8601 text in UTC ('...Z') to a zone-free timestamp of the same wall time."""
    t = F.regexp_replace(col_of(c), r"(?i)(Z|[+-]00:?00)$", "")
    return t.try_cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` of zone-free timestamps (wall-clock
    difference, whatever the session time zone)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime or text, independent of the
    Python process's time zone (the value is passed as text)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")

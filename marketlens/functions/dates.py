"""Column expressions for timestamp text, date keys and calendar parts.

All expressions are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: 'yyyy-MM-dd HH:mm:ss' or a bare 'yyyy-MM-dd' (midnight).
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse timestamp text to a zone-less timestamp.

    Only the two accepted layouts parse; NULL, empty text, other layouts and
    impossible dates (such as February 30) give NULL. The result is
    ``timestamp_ntz``, so no session time zone can shift it.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def invalid_timestamp_text(c: Column | str) -> Column:
    """True where the column holds text that is present but does not parse."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` as a 32-bit integer, computed arithmetically (no formatting)."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_of_key(key: Column | str) -> Column:
    """Year of a ``yyyyMMdd`` key."""
    return (F.floor(_col(key) / 10000)).cast("int")


def month_of_key(key: Column | str) -> Column:
    """Month of a ``yyyyMMdd`` key."""
    return (F.floor(_col(key) / 100) % 100).cast("int")


def months_since(year: Column, month: Column, origin_year: Column, origin_month: Column) -> Column:
    """Month index counted from an origin month, which has index 0."""
    return ((year - origin_year) * 12 + (month - origin_month)).cast("int")


def month_name(month: Column | str) -> Column:
    """Full English month name of a month number 1..12 (locale and time-zone free)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, _col(month).cast("int"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (negative when ``end`` is earlier).

    Works on zone-less timestamps, so daylight-saving shifts of the session
    time zone cannot add or lose an hour.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(86_400_000_000.0)

"""Date expressions: month buckets, month lengths and time-zone-proof days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a DATE (``trunc``, not ``date_trunc``,
    which would return a timestamp)."""
    return F.trunc(_col(d), "month")


def days_in_month(d: str | Column) -> Column:
    """Calendar length of the date's month, 28 to 31, leap years included."""
    return F.dayofmonth(F.last_day(_col(d)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works on the epoch microseconds, so a session set to another zone cannot
    move a late-evening load onto the next day.
    """
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)

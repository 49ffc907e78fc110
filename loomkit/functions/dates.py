"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def within_utc_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """Whether a timestamp lies in these UTC days, as a range that Parquet scans can use to skip row groups."""
    start, end = (dt.datetime.combine(d, dt.time(), dt.UTC) for d in (first, last + dt.timedelta(days=1)))
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def as_date(value: str | dt.date) -> dt.date:
    """Parse ``YYYY-MM-DD`` text or pass a date through."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Inclusive list of days; empty when ``first`` is after ``last``."""
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []

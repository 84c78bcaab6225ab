"""Time helpers that do not depend on the session time zone.

Block times are instants; days are UTC calendar days computed from epoch
microseconds, so a job gives the same days under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_instant(value) -> dt.datetime:
    """A UTC instant from a date, an ISO string or a datetime (naive means UTC)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value)
    if len(text) == 10:
        return as_instant(dt.date.fromisoformat(text))
    return as_instant(dt.datetime.fromisoformat(text))


def instant(value) -> Column:
    """Timestamp literal for a UTC instant."""
    return F.lit(as_instant(value))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


def day_start(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * _DAY_MICROS)


def days(first, last) -> list[dt.date]:
    """Every date from ``first`` to ``last``, both included."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]

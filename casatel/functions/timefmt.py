"""Timestamp literals, ISO 8601 parsing and calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 text the readers accept: date, 'T' or space, time, up to six
# fraction digits, then an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def ts_text(value) -> str:
    """A timestamp parameter as ISO text in UTC."""
    if isinstance(value, str):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat(sep=" ")
    raise TypeError(f"not a timestamp: {value!r}")


def ts_lit(value) -> Column:
    """A timestamp literal, read in the session zone (UTC), never the Python host zone."""
    return F.lit(ts_text(value)).cast("timestamp")


def minus_minutes(value, minutes: float) -> Column:
    return ts_lit(value) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(minutes) * 60.0))


def minus_hours(value, hours: float) -> Column:
    return minus_minutes(value, float(hours) * 60.0)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text to a UTC timestamp; null for anything else.

    The shape test comes first because a bare cast also accepts '2024' or
    '2024-11-03 1:2:3'. Text without an offset is read as UTC.
    """
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the aligned bucket [k * size, (k + 1) * size) counted from the epoch."""
    size_us = int(minutes) * 60 * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)))


def month_key(ts: Column) -> Column:
    """The calendar month of a UTC timestamp as 'YYYY_MM'."""
    return F.date_format(ts, "yyyy_MM")

"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Preserves microsecond precision in text formats. Spark's default truncates to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_periods(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of periods from `start` to `end`, rounded down."""
    return _floor_divide(elapsed_micros(start, end), to_micros(period))


def period_number(ts: Column, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return _floor_divide(F.unix_micros(ts), to_micros(period))


def add_duration(ts: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))

"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
MICROS = 1_000_000


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of `seconds` between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds`."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)


def micros_into_day(timestamp: Column | str) -> Column:
    return F.pmod(F.unix_micros(timestamp), F.lit(DAY * MICROS))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS


def is_late_arrival(measured_at: Column | str, ingested_at: Column | str) -> Column:
    """Check whether a reading was ingested too late for the run on the day after measurement."""
    return period_index(ingested_at, DAY) - period_index(measured_at, DAY) > 1

"""Conversions between epoch seconds, timestamps and UTC dates, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_to_timestamp(epoch_time: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.rint(epoch_time * 1_000_000).try_cast("bigint"))


def utc_date(epoch_time: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_time / SECONDS_PER_DAY).try_cast("int"))


def utc_month(epoch_time: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_date(epoch_time), "month")


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return year * 12 + month


def date_to_epoch_seconds(day: date) -> int:
    """Return the epoch seconds at 00:00 UTC on the given date."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY

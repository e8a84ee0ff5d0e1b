"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    pmod,
    trunc,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_HOURS_PER_DAY = 24


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_hour_to_date(utc_hour(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def format_hour(epoch_hour: Column) -> Column:
    """Format a `utc_hour` value as `yyyy-MM-dd HH:00`."""
    date_str = _epoch_hour_to_date(epoch_hour).cast("string")
    return format_string("%s %02d:00", date_str, pmod(epoch_hour, _HOURS_PER_DAY))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than a formatted string."""
    return trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date, "yyyy-MM")


def _epoch_hour_to_date(epoch_hour: Column) -> Column:
    return date_from_unix_date(floor(epoch_hour / _HOURS_PER_DAY).cast("int"))

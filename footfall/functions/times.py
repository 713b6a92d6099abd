"""Date and time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc`` and ``timestamp_seconds`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    lit,
    unix_date,
    unix_timestamp,
    weekday,
    when,
)

from footfall.functions.numeric import floor_to

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def utc_time(timestamp_str: str) -> Column:
    """Create a timestamp literal from a string such as ``2025-01-24`` or ``2025-01-24 08:30:00``."""
    return lit(timestamp_str).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounding down for timestamps both before and after it."""
    floor_offset = expr("INTERVAL '0.999999' SECOND")
    return unix_timestamp(
        when(ts < utc_time("1970-01-01"), ts - floor_offset).otherwise(ts)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return utc_time("1970-01-01") + seconds * expr("INTERVAL '1' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, flooring each timestamp to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def epoch_day(date_or_ts: Column, span_days: int = 1) -> Column:
    """Return days since the Unix epoch for a date or timestamp, floored to a multiple of ``span_days``."""
    return floor_to(unix_date(date_or_ts.cast("date")), span_days)


def week_start(date: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date, weekday(date))

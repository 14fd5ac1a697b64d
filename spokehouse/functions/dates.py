"""Date and TIMESTAMP_NTZ expressions. None of them depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)

_FOUR_DIGIT_YEAR = r"^\s*(?!0000)\d{4}(?!\d)"
_EPOCH = "1970-01-01"


def parse_date(value: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (the last with an optional time) as a date; otherwise return null."""
    return when(
        value.cast("string").rlike(_FOUR_DIGIT_YEAR),
        value.cast("string").try_cast("date"),
    )


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def wall_time(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(20,6)")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def ntz_to_instant(timestamp: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. Watermarks require instants, and a plain cast would apply DST offsets."""
    return timestamp_seconds(seconds_between(wall_time(_EPOCH), timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC. Local time would jump backwards when DST ends."""
    return wall_time(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def run_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return the audit timestamp for written rows: ``fixed_time`` for a reproducible run, otherwise the write time."""
    return current_timestamp() if fixed_time is None else lit(fixed_time)

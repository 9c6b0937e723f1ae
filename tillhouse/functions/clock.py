"""Local time, time-of-day range and calendar period helpers for TIMESTAMP_NTZ columns."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, trunc

from tillhouse.rules import DEFAULT_RULES, ClockRange, Rules

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def shift_hours(timestamp_col: str, hours: int) -> Column:
    """Add a fixed number of hours to `timestamp_col`."""
    return expr(f"{timestamp_col} + INTERVAL {hours:d} HOURS")


def local_time(timestamp_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert `timestamp_col` from UTC to the chain's local time."""
    return shift_hours(timestamp_col, rules.local_offset_hours)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(19, 6)")


def epoch_micros(timestamp_col: Column) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return (seconds_between(expr(_EPOCH), timestamp_col) * MICROS_PER_SECOND).cast(
        "long"
    )


def epoch_seconds(timestamp_col: Column) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return floor(seconds_between(expr(_EPOCH), timestamp_col)).cast("long")


def _time_to_interval_sql(clock: time) -> str:
    whole_seconds = clock.hour * SECONDS_PER_HOUR + clock.minute * 60 + clock.second
    return f"INTERVAL '{whole_seconds}.{clock.microsecond:06d}' SECOND"


def is_in_time_range(timestamp_col: str, time_range: ClockRange) -> Column:
    """Check whether the time of day is in the inclusive range. Returns NULL for NULL input."""
    since_midnight = (
        f"({timestamp_col} - cast(cast({timestamp_col} AS date) AS timestamp_ntz))"
    )
    start, end = map(_time_to_interval_sql, time_range)
    return expr(f"{since_midnight} >= {start} AND {since_midnight} <= {end}")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    midnight = f"cast(cast({timestamp_col} AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour({timestamp_col}))")


def period_start(timestamp_col: str | Column, period: str) -> Column:
    """Return the start date of the timestamp's 'day', 'week' (starting Monday) or 'month'."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"unknown period {period!r}: use day, week or month")
    day = (
        col(timestamp_col) if isinstance(timestamp_col, str) else timestamp_col
    ).cast("date")
    return day if period == "day" else trunc(day, period)

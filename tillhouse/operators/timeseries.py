"""Calendars and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.measures import coalesce_zero
from tillhouse.rules import DayRange


def _explode_date_range(start: Column, end: Column) -> Column:
    """Explode the dates from `start` through `end`. The guard prevents a descending `sequence`."""
    return explode(when(start <= end, sequence(start, end)))


def cross_join_days(df: DataFrame, date_col: str, days: DayRange) -> DataFrame:
    """Repeat each row for every date in `days`, adding the date as `date_col`."""
    return df.withColumn(date_col, _explode_date_range(lit(days.first), lit(days.last)))


def fill_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, days: DayRange
) -> DataFrame:
    """Return one row per key and date in the range, filling measures with 0 on missing dates.

    `df` must have at most one row per key and date; all other columns are treated as measures. A
    row with a null or out-of-range date contributes no measures, but its key still gets a series.

    Each row is exploded into the dates up to the next row. This avoids joining to a date spine,
    scans `df` once, and limits each window partition to one row per calendar day.
    """
    start, end = lit(days.first), lit(days.last)
    window = Window.partitionBy(*keys).orderBy(col(date_col).asc_nulls_first())
    is_first = row_number().over(window) == 1
    intervals = df.withColumns(
        {
            "_from": when(is_first, start).otherwise(greatest(date_col, start)),
            "_to": least(date_sub(lead(date_col).over(window), 1), end),
        }
    )
    measures = [
        coalesce_zero(
            expr(f"if(_day = {date_col}, {field.name}, NULL)"), field.dataType
        ).alias(field.name)
        for field in df.schema
        if field.name not in (*keys, date_col)
    ]
    exploded = intervals.withColumn(
        "_day", _explode_date_range(col("_from"), col("_to"))
    )
    return exploded.select(col("_day").alias(date_col), *keys, *measures)


def flag_holidays(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add an `is_holiday` flag for `date_col`. Duplicate holiday dates do not duplicate rows."""
    holiday_dates = holidays.select("holiday_date").distinct()
    joined = df.join(holiday_dates, col(date_col) == col("holiday_date"), "left")
    return joined.withColumn("is_holiday", col("holiday_date").isNotNull()).drop(
        "holiday_date"
    )

"""The labor marts: time entries with wages and shifts, and the daily summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from tillhouse.functions.business import (
    BUSINESS_COLUMNS,
    business_key,
    business_type,
    null_if_business_key_missing,
    worked_evening,
    worked_morning,
)
from tillhouse.functions.clock import local_time
from tillhouse.functions.measures import total
from tillhouse.operators.timeseries import fill_gaps, flag_holidays
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import QUANTITY_SUM, WAGE_SUM


def get_non_deleted_entries(
    time_entries_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return time entries in local time, keeping duplicates. `deleted` must be false, not null.

    Only regular hours and wages are included; the labor marts exclude overtime and tips.
    """
    entries_df = time_entries_df.filter(~col("deleted")).withColumns(
        {
            "clock_in": local_time("in_date", rules),
            "clock_out": local_time("out_date", rules),
        }
    )
    shift_columns = ("clock_in", "clock_out", "regular_hours")
    return entries_df.select(
        col("time_entry_id").alias("staff_time_entry_id"),
        col("employee_id").alias("staff_id"),
        col("job_id").alias("role_id"),
        col("business_date").alias("time_entry_date"),
        "clock_in",
        "clock_out",
        col("regular_hours").alias("total_hours"),
        "hourly_wage",
        (col("regular_hours") * col("hourly_wage")).alias("total_wages"),
        worked_morning(*shift_columns, rules).alias("worked_morning_shift"),
        worked_evening(*shift_columns, rules).alias("worked_evening_shift"),
        *business_key(),
        business_type("restaurant_name", rules).alias("business_type"),
    )


def get_distinct_entries(
    time_entries_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `staff_time_entry` rows without the holiday flag."""
    return get_non_deleted_entries(time_entries_df, rules).distinct()


def staff_time_entry(
    time_entries_df: DataFrame, holidays_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return non-deleted entries without exact duplicates. Differing versions are all kept."""
    flagged_df = flag_holidays(
        get_distinct_entries(time_entries_df, rules), "time_entry_date", holidays_df
    )
    return flagged_df.selectExpr(
        f"* EXCEPT ({', '.join(BUSINESS_COLUMNS)})", *BUSINESS_COLUMNS
    )


def labor_measures() -> list[Column]:
    """Return aggregate expressions for hours, wages and shift counts."""
    return [
        total("total_hours", QUANTITY_SUM).alias("total_hours"),
        total("total_wages", WAGE_SUM).alias("total_wages"),
        count_if("worked_morning_shift").alias("morning_shift_count"),
        count_if("worked_evening_shift").alias("evening_shift_count"),
    ]


def daily_labor(entries_df: DataFrame) -> DataFrame:
    """Aggregate labor measures by business and POS business date, for days with entries.

    `total_shift_count` is not a headcount: an entry can count toward both shifts or neither.
    """
    return (
        entries_df.groupBy(
            col("time_entry_date").alias("shift_date"), *BUSINESS_COLUMNS
        )
        .agg(*labor_measures())
        .withColumn(
            "total_shift_count", expr("morning_shift_count + evening_shift_count")
        )
    )


def labor_series(
    entries_df: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return gap-filled daily labor up to the run date for every business with any entry."""
    daily_df = daily_labor(
        entries_df.withColumn(
            "time_entry_date", null_if_business_key_missing("time_entry_date")
        )
    )
    return fill_gaps(
        daily_df, BUSINESS_COLUMNS, "shift_date", rules.summary_days(run_date)
    )


def staff_shift_summarized(
    entries_df: DataFrame,
    holidays_df: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the daily labor series with a holiday flag, sorted by date."""
    series_df = labor_series(entries_df, run_date, rules)
    return flag_holidays(series_df, "shift_date", holidays_df).orderBy("shift_date")

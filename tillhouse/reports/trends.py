"""Daily sales trends per location.

All reports take the gap-filled `tickets_summarized`. Each location has one row per day, so window
partition size is bounded by the date range, regardless of ticket volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    percentile,
    row_number,
    trunc,
    weekday,
    when,
)

from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.timeseries import flag_holidays
from tillhouse.schemas import MONEY_SUM

# 52 weeks, so that year-over-year comparisons use the same weekday.
YEAR_DAYS = 364


def _location_date_window() -> WindowSpec:
    return Window.partitionBy("business_id").orderBy("business_date")


def same_weekday_window() -> WindowSpec:
    """Return a window partitioned by location and weekday."""
    return Window.partitionBy("business_id", weekday("business_date"))


def location_days(summary: DataFrame) -> DataFrame:
    """Aggregate daily sales and tickets per location ID, across name and address changes."""
    return summary.groupBy("business_id", "business_date").agg(
        total("total_ticket_amount").alias("sales_amount"),
        F.sum("ticket_count").alias("ticket_count"),
    )


def trailing_sales(summary: DataFrame) -> DataFrame:
    """Return daily sales with trailing, month-to-date and year-over-year metrics."""

    def trailing_sum(days: int) -> Column:
        amount = F.sum("sales_amount").over(
            _location_date_window().rowsBetween(1 - days, 0)
        )
        return when(row_number().over(_location_date_window()) >= days, amount).cast(
            MONEY_SUM
        )

    month_window = Window.partitionBy("business_id", trunc("business_date", "month"))
    month_to_date = F.sum("sales_amount").over(month_window.orderBy("business_date"))
    trends_df = location_days(summary).select(
        "business_id",
        "business_date",
        "sales_amount",
        trailing_sum(7).alias("trailing_7_days"),
        trailing_sum(28).alias("trailing_28_days"),
        month_to_date.cast(MONEY_SUM).alias("month_to_date"),
        lag("sales_amount", YEAR_DAYS)
        .over(_location_date_window())
        .alias("year_earlier_amount"),
    )
    return trends_df.withColumn(
        "year_ratio", safe_divide("sales_amount", "year_earlier_amount")
    )


def holiday_lift(summary: DataFrame, holidays: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare holiday sales with the same weekday's non-holiday average within +/- `weeks`."""
    baseline_window = (
        same_weekday_window().orderBy("business_date").rowsBetween(-weeks, weeks)
    )
    non_holiday_sales = when(~col("is_holiday"), col("sales_amount"))
    return (
        flag_holidays(location_days(summary), "business_date", holidays)
        .withColumns(
            {
                "baseline_days": count(non_holiday_sales).over(baseline_window),
                "baseline_sum": F.sum(non_holiday_sales).over(baseline_window),
            }
        )
        .filter("is_holiday")
        .select(
            "business_id",
            "business_date",
            "sales_amount",
            "baseline_days",
            safe_divide("baseline_sum", "baseline_days").alias("baseline_amount"),
        )
        .withColumn("lift", safe_divide("sales_amount", "baseline_amount"))
    )


def find_zero_ticket_streaks(summary: DataFrame) -> DataFrame:
    """Find each location's streaks of consecutive days with no tickets."""
    daily_df = location_days(summary).withColumns(
        {
            "trading_days": count_if(col("ticket_count") > 0).over(
                _location_date_window()
            ),
            "is_last": lead("business_date").over(_location_date_window()).isNull(),
        }
    )
    return (
        daily_df.filter("ticket_count = 0")
        .groupBy("business_id", "trading_days")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            count("*").alias("day_count"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .drop("trading_days")
    )


def find_outlier_days(
    summary: DataFrame, holidays: DataFrame, threshold: float = 5
) -> DataFrame:
    """Find trading days with outlying sales, using the median absolute deviation (MAD).

    An outlier is more than `threshold` MADs from the median for its location and weekday.
    Amounts are converted to cents, whose halves and quarters are exact in floating point, so
    rounding error never flags a day that is exactly at the threshold.
    """
    abs_deviation = F.abs(col("cents") - col("median"))
    return (
        flag_holidays(
            location_days(summary.filter("ticket_count > 0")), "business_date", holidays
        )
        .withColumn("cents", (col("sales_amount") * 100).cast("double"))
        .withColumn("median", percentile("cents", 0.5).over(same_weekday_window()))
        .withColumn(
            "deviation", percentile(abs_deviation, 0.5).over(same_weekday_window())
        )
        .filter((col("deviation") > 0) & (abs_deviation > col("deviation") * threshold))
        .selectExpr(
            "business_id",
            "business_date",
            "sales_amount",
            "median / 100 AS median_amount",
            "deviation / 100 AS median_deviation",
            "is_holiday",
        )
    )

"""Forecast daily sales per location as recent level x weekday seasonality x holiday effect.

The level is the mean of recent weeks adjusted for the other two factors, so it tracks openings and
closures. Weekday seasonality and the holiday effect use a location's full history, since they
change slowly and estimates from a few weeks are mostly noise. Every step is a window function
partitioned by location, so all locations are fitted at once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    nullifzero,
    percentile,
    sequence,
    var_samp,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.timeseries import flag_holidays
from tillhouse.reports.trends import same_weekday_window
from tillhouse.schemas import MONEY_SUM

RECENT_WEEKS = 8

# Seasonality is fitted on values capped at this quantile of the same weekday's trading days, so a
# single outlier order cannot permanently skew a weekday.
PATTERN_QUANTILE = 0.95


def _shrunk_factor(day_filter: Column, expected: Column, window: WindowSpec) -> Column:
    """Return the mean ratio of sales to `expected` on matching days, shrunk towards 1 if noisy."""
    ratio = when(day_filter, safe_divide("tamed", expected))
    effect = avg(ratio).over(window) - 1
    sampling_variance = safe_divide(
        var_samp(ratio).over(window), count(ratio).over(window)
    )
    return 1 + zeroifnull(
        effect * safe_divide(effect**2, effect**2 + sampling_variance)
    )


def _extend_to_horizon(
    summary: DataFrame, measure: str, cutoff: date, end_date: date
) -> DataFrame:
    """Extend each location's series to `end_date`. `actual` is NULL on days beyond the summary."""
    day = col("business_date")
    sequence_end = when(day == cutoff, lit(end_date)).otherwise(day)
    return (
        summary.filter(day <= end_date)
        .withColumn("day", explode(sequence(day, sequence_end)))
        .groupBy("business_id", "day")
        .agg(F.sum(when(col("day") == day, col(measure))).alias("actual"))
        .withColumnRenamed("day", "business_date")
    )


def forecast_measure(
    summary: DataFrame,
    measure: str,
    holidays: DataFrame,
    last_training_day: date,
    horizon_days: int,
) -> DataFrame:
    """Forecast a column of the gap-filled sales summary for the days after `last_training_day`.

    Returns the `actual` value where the summary has one, the `forecast`, and a naive `baseline`:
    the mean of the same weekday over recent weeks.
    """
    day = col("business_date")
    is_holiday = col("is_holiday")
    is_training = day <= last_training_day
    is_recent = is_training & (day > last_training_day - timedelta(weeks=RECENT_WEEKS))
    is_regular = is_training & ~is_holiday
    by_location = Window.partitionBy("business_id")

    def sum_recent(column: str, window: WindowSpec) -> Column:
        return F.sum(when(is_recent, col(column))).over(window)

    end_date = last_training_day + timedelta(horizon_days)
    series = _extend_to_horizon(summary, measure, last_training_day, end_date)
    baseline = safe_divide(
        sum_recent("actual", same_weekday_window()),
        count_if(is_recent).over(same_weekday_window()),
    )
    outlier_cap = percentile(nullifzero("known"), PATTERN_QUANTILE).over(
        same_weekday_window()
    )
    return (
        flag_holidays(series, "business_date", holidays)
        # The model reads the measure only from this column. Days with net refunds are clipped to 0.
        .withColumn("known", when(is_training, expr("double(greatest(actual, 0))")))
        .withColumn("tamed", least("known", outlier_cap))
        .withColumn("usual", avg(when(is_regular, col("tamed"))).over(by_location))
        .withColumn(
            "weekday", _shrunk_factor(is_regular, col("usual"), same_weekday_window())
        )
        .withColumn(
            "festive",
            _shrunk_factor(
                is_training & is_holiday, expr("usual * weekday"), by_location
            ),
        )
        .withColumn("pattern", expr("weekday * if(is_holiday, festive, 1)"))
        .withColumn(
            "level",
            safe_divide(
                sum_recent("known", by_location), sum_recent("pattern", by_location)
            ),
        )
        .withColumns(
            {"baseline": baseline, "forecast": expr("greatest(level * pattern, 0)")}
        )
        .filter(~is_training)
        .select("business_id", "business_date", "actual", "baseline", "forecast")
    )


def forecast_sales(
    summary: DataFrame,
    holidays: DataFrame,
    last_training_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast the daily sales amount using `forecast_measure`."""
    sales = forecast_measure(
        summary, "total_ticket_amount", holidays, last_training_day, horizon_days
    )
    return sales.withColumn("actual", col("actual").cast(MONEY_SUM)).withColumnsRenamed(
        {name: f"{name}_amount" for name in ("actual", "baseline", "forecast")}
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the model and the baseline."""
    return forecast.selectExpr(
        "sqrt(avg(pow(forecast_amount - actual_amount, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline_amount - actual_amount, 2))) AS baseline_rmse",
    )

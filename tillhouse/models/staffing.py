"""Daily labor demand per location, modeled as base hours plus hours per ticket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, zeroifnull

from tillhouse.functions.measures import safe_divide
from tillhouse.models.forecast import forecast_measure
from tillhouse.reports.labor import sales_and_labor_days

# Coefficients below this magnitude are treated as floating-point noise.
EPSILON = 1e-9


def _zero_if_negligible(coefficient: Column) -> Column:
    return when(F.abs(coefficient) < EPSILON, 0.0).otherwise(coefficient)


def _co_moment(count_col: str, other_col: str) -> Column:
    """Compute the covariance times the squared row count, using exact decimal arithmetic.

    `regr_slope` uses floating point, where a constant column can end up with a tiny variance.
    """
    x = col(count_col).cast("decimal(19, 0)")
    y = col(other_col)
    return count("*") * F.sum(x * y) - F.sum(x) * F.sum(y)


def fit_labor_demand(sales_summary: DataFrame, labor_summary: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hours on ticket count over each location's staffed days.

    If the ticket count is constant, the slope is NULL and `base_hours` equals the mean hours.
    """
    hours_col = "total_hours"
    tickets_col = "ticket_count"
    mean_hours = safe_divide(F.sum(hours_col), count("*"))
    slope = safe_divide(
        _co_moment(tickets_col, hours_col), _co_moment(tickets_col, tickets_col)
    )
    base_hours = mean_hours - zeroifnull(slope) * avg(tickets_col)
    return (
        sales_and_labor_days(sales_summary, labor_summary)
        .filter(col(hours_col) > 0)
        .groupBy("business_id")
        .agg(
            count("*").alias("day_count"),
            avg(tickets_col).alias("mean_tickets"),
            mean_hours.alias("mean_hours"),
            _zero_if_negligible(base_hours).alias("base_hours"),
            _zero_if_negligible(slope).alias("hours_per_ticket"),
        )
    )


def plan_hours(
    sales_summary: DataFrame,
    labor_summary: DataFrame,
    holidays: DataFrame,
    last_known_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily ticket counts and the labor hours required if the location opens.

    `planned_hours` is NULL for a location with no recorded hours. Both summaries are read only up
    to `last_known_day`, and `sales_summary` is read twice.
    """
    demand = fit_labor_demand(
        sales_summary.filter(col("business_date") <= last_known_day),
        labor_summary.filter(col("shift_date") <= last_known_day),
    )
    ticket_forecast = forecast_measure(
        sales_summary, "ticket_count", holidays, last_known_day, horizon_days
    )
    hours_sql = "base_hours + coalesce(hours_per_ticket, 0) * forecast"
    return ticket_forecast.join(demand, "business_id", "left").selectExpr(
        "business_id",
        "business_date",
        "forecast AS expected_tickets",
        f"if({hours_sql} < 0, 0, {hours_sql}) AS planned_hours",
    )

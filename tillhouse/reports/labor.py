"""Reports on labor versus sales, and on employee hours and pay.

`entries` is the `staff_time_entry` mart and `tickets` is the ticket mart. Sales and labor are
combined with a union followed by an aggregation, which avoids an outer join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    zeroifnull,
)

from tillhouse.functions.business import is_non_empty
from tillhouse.functions.clock import hour_start, period_start
from tillhouse.functions.measures import safe_divide, total
from tillhouse.marts.sales import select_ticket_amounts, build_ticket_headers
from tillhouse.operators.cumulative import with_rank
from tillhouse.operators.intervals import covered_seconds_per_hour, join_latest_interval
from tillhouse.operators.joins import left_join_distinct, union_all
from tillhouse.operators.timeseries import flag_holidays
from tillhouse.operators.versions import get_latest_versions
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import LONG, QUANTITY_SUM, WAGE_SUM
from tillhouse.sinks.scratch import materialize

OVERTIME_RATE = Decimal("1.5")

# Entries longer than this are treated as missed clock-outs rather than time worked.
MAX_SHIFT_HOURS = 24


def sales_and_labor_days(
    sales_summary: DataFrame, labor_summary: DataFrame
) -> DataFrame:
    """Combine both daily summaries by location id and date, using 0 where either has no row."""
    labor = labor_summary.withColumnRenamed("shift_date", "business_date")
    count_columns = [
        "ticket_count",
        "lunch_ticket_count",
        "dinner_ticket_count",
        "morning_shift_count",
        "evening_shift_count",
    ]
    return (
        union_all([sales_summary, labor])
        .groupBy("business_id", "business_date")
        .agg(
            total("total_ticket_amount").alias("sales_amount"),
            total("total_hours", QUANTITY_SUM).alias("total_hours"),
            total("total_wages", WAGE_SUM).alias("total_wages"),
            *[total(name, LONG).alias(name) for name in count_columns],
        )
    )


def daily_productivity(
    sales_summary: DataFrame, labor_summary: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute labor cost ratio, sales per hour and tickets per shift by location and day."""
    daily_totals = sales_and_labor_days(sales_summary, labor_summary)
    return flag_holidays(daily_totals, "business_date", holidays).select(
        "business_id",
        "business_date",
        "sales_amount",
        "total_hours",
        "total_wages",
        safe_divide("total_wages", "sales_amount").alias("labor_cost_ratio"),
        safe_divide("sales_amount", "total_hours").alias("sales_per_hour"),
        safe_divide("lunch_ticket_count", "morning_shift_count").alias(
            "lunch_tickets_per_shift"
        ),
        safe_divide("dinner_ticket_count", "evening_shift_count").alias(
            "dinner_tickets_per_shift"
        ),
        "is_holiday",
    )


def business_day_productivity(
    orders: DataFrame,
    checks: DataFrame,
    entries: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate sales and wages by location and POS business day, which extends past midnight.

    The summaries group labor by business day but sales by calendar day, which distorts the labor
    cost of late-night locations. `shifted_amount` is the amount that the sales summary attributes
    to a different day.
    """
    headers = build_ticket_headers(orders, rules, also=["business_date"])
    tickets = left_join_distinct(headers, select_ticket_amounts(checks), "ticket_id")
    shifted_amount = expr("if(date(opened_date) != business_date, total_amount, NULL)")
    return (
        union_all(
            [tickets, entries.withColumnRenamed("time_entry_date", "business_date")]
        )
        .filter("business_date IS NOT NULL")
        .groupBy("business_id", "business_date")
        .agg(
            total("total_amount").alias("sales_amount"),
            total(shifted_amount).alias("shifted_amount"),
            total("total_wages", WAGE_SUM).alias("total_wages"),
        )
        .withColumn("labor_cost_ratio", safe_divide("total_wages", "sales_amount"))
    )


def staffing_by_hour(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count clocked-in staff and opened orders by location and local hour.

    Time in an employee's overlapping or duplicate entries is counted only once.
    """
    shifts = entries.filter(is_non_empty("staff_id")).filter(
        f"clock_out - clock_in <= INTERVAL {MAX_SHIFT_HOURS} HOURS"
    )
    coverage = covered_seconds_per_hour(
        shifts, ["business_id", "staff_id"], "clock_in", "clock_out"
    )
    # Aggregate before the union: if shifts shared a stage with the much wider tickets, Spark would
    # process all of them in a single task.
    hourly_staff = coverage.groupBy("business_id", "hour_start").agg(
        count("staff_id").alias("staff_count"),
        F.sum("covered_seconds").alias("staff_seconds"),
    )
    opened_tickets = tickets.filter("opened_date IS NOT NULL").select(
        "business_id",
        hour_start("opened_date").alias("hour_start"),
        "ticket_id",
        "total_amount",
    )
    return (
        union_all([hourly_staff, opened_tickets])
        .groupBy("business_id", "hour_start")
        .agg(
            total("staff_count", LONG).alias("staff_count"),
            total("staff_seconds", LONG).alias("staff_seconds"),
            count_distinct("ticket_id").alias("order_count"),
            total("total_amount").alias("sales_amount"),
        )
    )


def server_months(tickets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each employee's monthly sales, hours and wages, ranked by sales within the location."""
    sales = tickets.select(
        "business_id",
        period_start("opened_date", "month").alias("month"),
        col("employee_server_id").alias("employee_id"),
        "ticket_id",
        "total_amount",
    )
    labor = entries.select(
        "business_id",
        period_start("time_entry_date", "month").alias("month"),
        col("staff_id").alias("employee_id"),
        "total_hours",
        "total_wages",
    )
    monthly_totals = materialize(
        union_all([sales, labor])
        .filter(is_non_empty("employee_id") & col("month").isNotNull())
        .groupBy("business_id", "month", "employee_id")
        .agg(
            count_distinct("ticket_id").alias("order_count"),
            total("total_amount").alias("sales_amount"),
            total("total_hours", QUANTITY_SUM).alias("total_hours"),
            total("total_wages", WAGE_SUM).alias("total_wages"),
        )
    )
    sales_per_hour = when(
        col("total_hours") > 0, safe_divide("sales_amount", "total_hours")
    )
    monthly_metrics = monthly_totals.withColumn("sales_per_hour", sales_per_hour)
    sales_cents = (col("sales_amount") * 100).cast("long")
    return with_rank(
        monthly_metrics, ["business_id", "month"], sales_cents, "sales_rank"
    )


def match_orders_to_shifts(
    orders: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each valid order to its server's active time entry, with nulls if not clocked in."""
    join_keys = ["business_id", "employee_server_id"]
    server_orders = (
        build_ticket_headers(orders, rules)
        .select("ticket_id", *join_keys, "opened_date")
        .dropna()
        .filter(is_non_empty("employee_server_id"))
        .distinct()
    )
    shifts = entries.filter("staff_time_entry_id IS NOT NULL").selectExpr(
        "business_id",
        "staff_id AS employee_server_id",
        "staff_time_entry_id",
        "clock_in",
        "clock_out",
    )
    return join_latest_interval(
        server_orders, shifts, join_keys, "opened_date", "clock_in", "clock_out"
    )


def weekly_pay(time_entries: DataFrame) -> DataFrame:
    """Aggregate each employee's weekly hours, pay and tips across all locations.

    Uses the latest version of each entry. Pay is rounded to cents only after summing.
    """
    columns = [
        "deleted",
        "business_date",
        "employee_id",
        "regular_hours",
        "overtime_hours",
        "hourly_wage",
        "non_cash_tips",
        "declared_cash_tips",
    ]
    return (
        get_latest_versions(time_entries, "time_entry_id", columns)
        .filter(
            ~col("deleted")
            & col("business_date").isNotNull()
            & is_non_empty("employee_id")
        )
        .groupBy(
            "employee_id", period_start("business_date", "week").alias("week_start")
        )
        .agg(
            count("*").alias("entry_count"),
            count_if(col("hourly_wage").isNull()).alias("unpriced_entries"),
            total("regular_hours", QUANTITY_SUM).alias("regular_hours"),
            total("overtime_hours", QUANTITY_SUM).alias("overtime_hours"),
            total(expr("regular_hours * hourly_wage")).alias("regular_pay"),
            total(expr(f"overtime_hours * hourly_wage * {OVERTIME_RATE}")).alias(
                "overtime_pay"
            ),
            total(zeroifnull("non_cash_tips") + zeroifnull("declared_cash_tips")).alias(
                "tips"
            ),
        )
    )

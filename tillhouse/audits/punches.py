"""Audits for time entries that are invalid or distort the labor summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least

from tillhouse.functions.business import is_non_empty
from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import total
from tillhouse.operators.intervals import find_overlapping_pairs
from tillhouse.operators.versions import get_latest_versions
from tillhouse.schemas import QUANTITY_SUM, WAGE_SUM
from tillhouse.sinks.scratch import materialize

ENTRY_ERROR_CONDITIONS = {
    "missing_punch": "clock_in IS NULL OR clock_out IS NULL",
    "out_before_in": "clock_out < clock_in",
    "negative_hours": "total_hours < 0",
    "no_wages": "total_wages IS NULL",
    "no_staff": "staff_id IS NULL OR staff_id = ''",
    "no_date": "time_entry_date IS NULL",
    "both_shifts": "worked_morning_shift AND worked_evening_shift",
    "no_shift": "NOT worked_morning_shift AND NOT worked_evening_shift AND total_hours >= 1",
}


def count_entry_errors(entries: DataFrame) -> DataFrame:
    """Count labor mart rows matching each of `ENTRY_ERROR_CONDITIONS`, by business and entry ID."""
    errors_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in ENTRY_ERROR_CONDITIONS.items()
    )
    return (
        entries.withColumn("problem", expr(f"explode(array({errors_sql}))"))
        .filter("problem IS NOT NULL")
        .groupBy("business_id", "staff_time_entry_id", "problem")
        .agg(count("*").alias("row_count"))
    )


def find_overlapping_entries(time_entries: DataFrame) -> DataFrame:
    """Find overlapping pairs of an employee's current time entries, within or across locations."""
    columns = [
        "deleted",
        "out_date",
        "in_date",
        "employee_id",
        "restaurant_external_id",
    ]
    latest_entries = get_latest_versions(time_entries, "time_entry_id", columns)
    active_entries = materialize(
        latest_entries.filter(~col("deleted") & is_non_empty("employee_id"))
    )
    pairs = find_overlapping_pairs(
        active_entries, ["employee_id"], "time_entry_id", "in_date", "out_date"
    )
    id_columns = ("earlier.time_entry_id", "later.time_entry_id")
    overlap_seconds = seconds_between(
        col("later.in_date"), least("earlier.out_date", "later.out_date")
    )
    return pairs.select(
        least(*id_columns).alias("first_entry_id"),
        greatest(*id_columns).alias("second_entry_id"),
        "employee_id",
        overlap_seconds.cast("long").alias("overlap_seconds"),
        expr(
            "earlier.restaurant_external_id = later.restaurant_external_id AS same_business"
        ),
    )


def summarize_off_roster_labor(
    entries: DataFrame, employees: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Sum hours and wages for employees who are not on any roster or worked an unassigned job."""
    labor_totals = (
        entries.filter(is_non_empty("staff_id"))
        .groupBy("business_id", "staff_id", "role_id")
        .agg(
            count("*").alias("entry_count"),
            total("total_hours", QUANTITY_SUM).alias("total_hours"),
            total("total_wages", WAGE_SUM).alias("total_wages"),
        )
    )
    roster = employees.selectExpr("employee_id AS staff_id", "true AS listed")
    assignments = jobs.selectExpr(
        "employee_id AS staff_id", "job_id AS role_id", "true AS assigned"
    )
    problem_sql = """CASE WHEN listed IS NULL THEN 'unknown_employee'
        WHEN assigned IS NULL AND role_id IS NOT NULL THEN 'job_not_assigned' END AS problem"""
    keys = labor_totals.columns[:3]
    measures = labor_totals.columns[3:]
    return (
        labor_totals.join(roster.distinct(), "staff_id", "left")
        .join(assignments.distinct(), ["staff_id", "role_id"], "left")
        .selectExpr(*keys, problem_sql, *measures)
        .filter("problem IS NOT NULL")
    )

"""Queries that build a mart from `data_dir`, publish it to a scratch warehouse and read it back.

The last four queries do not publish. They expose intermediate results for debugging a metric.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import labor, sales
from tillhouse.marts.publish import MartPublisher
from tillhouse.marts.views import open_marts
from tillhouse.rules import RUN_DATE
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import TableFolder


def _create_publisher(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> MartPublisher:
    return MartPublisher(
        TableFolder(spark, data_dir), Warehouse.scratch(spark), run_date
    )


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders with their check amounts, business type and local times."""
    return _create_publisher(spark, data_dir).tickets()


def ticket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of valid orders, with totals and local times."""
    return _create_publisher(spark, data_dir).ticket_items()


def current_ticket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each line item of a valid order."""
    return _create_publisher(spark, data_dir).current_ticket_items()


def staff_time_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted time entries with wages, shift flags and a holiday flag."""
    return _create_publisher(spark, data_dir).staff_time_entry()


def tickets_summarized(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return gap-filled daily sales per business, with meal counts and a holiday flag."""
    publisher = _create_publisher(spark, data_dir, run_date)
    publisher.tickets()
    return publisher.tickets_summarized()


def staff_shift_summarized(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return gap-filled daily hours, wages and shift counts per business, with a holiday flag."""
    publisher = _create_publisher(spark, data_dir, run_date)
    publisher.staff_time_entry()
    return publisher.staff_shift_summarized()


def brand_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket mart filtered to the brand."""
    publisher = _create_publisher(spark, data_dir)
    publisher.tickets()
    return publisher.brand_copy("tickets")


def brand_ticket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-item mart filtered to the brand."""
    publisher = _create_publisher(spark, data_dir)
    publisher.ticket_items()
    return publisher.brand_copy("ticket_items")


def brand_staff_time_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labor detail mart filtered to the brand."""
    publisher = _create_publisher(spark, data_dir)
    publisher.staff_time_entry()
    return publisher.brand_copy("staff_time_entry")


def brand_tickets_summarized(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the daily sales summary filtered to the brand."""
    publisher = _create_publisher(spark, data_dir, run_date)
    publisher.tickets()
    publisher.tickets_summarized()
    return publisher.brand_copy("tickets_summarized")


def brand_staff_shift_summarized(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the daily labor summary filtered to the brand."""
    publisher = _create_publisher(spark, data_dir, run_date)
    publisher.staff_time_entry()
    publisher.staff_shift_summarized()
    return publisher.brand_copy("staff_shift_summarized")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid raw order records with business type and local times, before any join."""
    return sales.build_ticket_headers(TableFolder(spark, data_dir)["pos_orders"])


def live_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-deleted time entries with wages and shift flags, including duplicates."""
    return labor.get_non_deleted_entries(TableFolder(spark, data_dir)["time_entries"])


def daily_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day with tickets, including dates and unnamed businesses the summary omits."""
    return sales.daily_sales(open_marts(spark, data_dir).tickets())


def daily_labor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labor per day worked, including dates and unnamed businesses the summary omits."""
    return labor.daily_labor(open_marts(spark, data_dir).entries())

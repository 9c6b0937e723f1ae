"""Audit queries that run against a table folder or a warehouse and its published marts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.audits import deliveries, integrity, loads, punches, revenue, tips
from tillhouse.feeds import (
    ALL_FEEDS,
    EMPLOYEE_FEED,
    ORDER_FEED,
    ORDERS,
    RAW_TABLES,
    TIME_ENTRY_FEED,
    Feed,
)
from tillhouse.marts import labor
from tillhouse.marts.views import Marts, Source, open_marts
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.responses import build_feed_rows, scan, spread, typed_reader

log = logging.getLogger(__name__)


def _get_order_tables(marts: Marts) -> list[DataFrame]:
    return [marts.tables[spec.table] for spec in ORDER_FEED.levels]


def date_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last dates covered by the labor mart."""
    return labor.get_non_deleted_entries(
        open_marts(spark, source).tables["time_entries"]
    ).selectExpr(
        "min(time_entry_date) AS first_date", "max(time_entry_date) AS last_date"
    )


def created_range_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest creation times per order batch and table."""
    pages = open_marts(spark, source).tables[ORDER_FEED.response_table]
    return loads.compute_created_ranges(
        build_feed_rows(pages, ORDER_FEED, ORDER_FEED.levels)
    )


def distinct_employees_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct employees in each batch of time entries."""
    responses = open_marts(spark, source).tables[TIME_ENTRY_FEED.response_table]
    feed_tables = build_feed_rows(responses, TIME_ENTRY_FEED, TIME_ENTRY_FEED.levels)
    return loads.count_employees_per_batch(feed_tables["time_entries"])


def page_counts_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records on each fetched order page, with a running total per attempt."""
    return loads.count_records_per_page(
        open_marts(spark, source).tables[ORDER_FEED.response_table]
    )


def feed_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the fields and JSON types in the feeds, and when each was first and last seen."""
    tables = open_marts(spark, source).tables
    return loads.profile_schema_drift(
        [(feed, tables[feed.response_table]) for feed in ALL_FEEDS]
    )


def primary_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate labor and ticket mart keys; log the `passes_key_checks` result."""
    marts = open_marts(spark, source)
    violations = integrity.mart_key_violations(marts.entries(), marts.tickets())
    report = marts.audit("mart_key_violations", violations)
    log.info(
        "primary key check: %s",
        "pass" if integrity.passes_key_checks(report) else "fail",
    )
    return report


def business_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """List every name and address loaded for each location."""
    tables = open_marts(spark, source).tables
    return integrity.get_name_history(
        tables["pos_orders"], tables["time_entries"], tables["locations"]
    )


def orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders, checks and selections whose parent or children are missing."""
    return integrity.find_orphans(*_get_order_tables(open_marts(spark, source)))


def excluded_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows per location and month, as valid or by reason for exclusion from marts."""
    marts = open_marts(spark, source)
    return integrity.count_order_outcomes(marts.tables["pos_orders"], marts.rules)


def check_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find checks whose amount differs from the sum of their line items."""
    tables = open_marts(spark, source).tables
    return revenue.reconcile_checks_with_lines(
        tables["order_checks"], tables["order_check_selections"]
    )


def ticket_revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily revenue understated in tickets (even splits) or overstated in items (replays)."""
    marts = open_marts(spark, source)
    return revenue.reconcile_mart_revenue(*_get_order_tables(marts), marts.rules)


def tip_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each server's check tips with the tips on their time entries, per business date."""
    tables = open_marts(spark, source).tables
    orders = tables["pos_orders"]
    checks = tables["order_checks"]
    return tips.reconcile_tips_with_entries(orders, checks, tables["time_entries"])


def time_entry_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Report entries with missing or reversed punches, missing wages, or both shifts or neither."""
    return punches.count_entry_errors(open_marts(spark, source).entries())


def overlapping_time_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlapping time entries for the same employee."""
    return punches.find_overlapping_entries(
        open_marts(spark, source).tables["time_entries"]
    )


def unrostered_work(spark: SparkSession, source: Source) -> DataFrame:
    """Report paid time for employees who are not on any roster or worked an unassigned job."""
    marts = open_marts(spark, source)
    responses = marts.tables[EMPLOYEE_FEED.response_table]
    roster = build_feed_rows(responses, EMPLOYEE_FEED, EMPLOYEE_FEED.levels)
    return punches.summarize_off_roster_labor(
        marts.entries(), roster["employees"], roster["employee_jobs"]
    )


def batch_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report each feed batch's document and rejection counts and whether it must be refetched."""
    tables = open_marts(spark, source).tables

    def summarize_feed(feed: Feed) -> DataFrame:
        scan_result = scan(
            spread(tables[feed.response_table]), typed_reader(feed, tables=())
        )
        return deliveries.summarize_batch_outcomes(scan_result).select(
            lit(feed.name).alias("feed"), "*"
        )

    return union_all(
        run_concurrently(spark, [partial(summarize_feed, feed) for feed in ALL_FEEDS])
    )


def order_delivery_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report order arrival lag in days per location, showing how long daily totals get restated."""
    marts = open_marts(spark, source)
    feed_tables = build_feed_rows(
        marts.tables[ORDER_FEED.response_table], ORDER_FEED, [ORDERS]
    )
    return deliveries.compute_delivery_lags(feed_tables[ORDERS.table], marts.rules)


def resent_column_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count column changes in redelivered records, which cause duplicate IDs in the marts."""
    tables = open_marts(spark, source).tables
    return union_all(
        deliveries.count_column_changes(tables[spec.table], spec).select(
            lit(spec.table).alias("table_name"), "*"
        )
        for spec in RAW_TABLES
    )

"""Entry points that run each batch job from a table directory into a new scratch warehouse."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date
from importlib import resources
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import feeds
from tillhouse.audits.loads import compute_order_batch_totals
from tillhouse.feeds import Feed, LoadSpec
from tillhouse.marts.publish import MartPublisher
from tillhouse.plans import backfill as backfill_job
from tillhouse.plans import compact, daily, refresh
from tillhouse.plans.item_update import update_ticket_items
from tillhouse.plans.roster_history import merge_rosters
from tillhouse.plans.sql_marts import EXAMPLE_MARTS, MARGIN_MARTS, run_sql_marts
from tillhouse.plans.summary_update import update_sales_summary
from tillhouse.plans.upsert import CurrentRecords
from tillhouse.rules import FEED_DAYS, RUN_DATE, DayRange
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.responses import build_feed_rows
from tillhouse.sources.tables import TableFolder
from tillhouse.sql_files import SqlFile

EXAMPLE_LOAD_SPEC = resources.files(__package__) / "example_load_spec.json"


def backfill(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Land the responses as JSON, load and reload a date range, and return the load counts."""
    stored = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    for feed in feeds.DAILY_FEEDS:
        landing.add(stored.responses(feed), feed)
    backfill_job.reload_days(landing, stored["locations"], warehouse, days)
    return backfill_job.backfill(landing, stored["locations"], warehouse, days)


def refresh_marts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the five marts and their brand copies, and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_marts(
        MartPublisher(TableFolder(spark, data_dir), warehouse, run_date)
    )
    return refresh.compute_control_totals(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Load every pending day, rebuild all ten marts and return the sales summary."""
    warehouse = Warehouse.scratch(spark)
    daily.daily_run(TableFolder(spark, data_dir), warehouse, days.first, days.last)
    return warehouse.mart("tickets_summarized").read()


def daily_user_marts(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Run the daily job with two SQL marts, and return the weekly margin and its brand copy."""
    warehouse = Warehouse.scratch(spark)
    sql_marts = SqlFile.read_all(MARGIN_MARTS)
    daily.daily_run(TableFolder(spark, data_dir), warehouse, *days, sql_marts=sql_marts)
    margins = warehouse.mart("weekly_margin").read().selectExpr("'all' AS scope", "*")
    return margins.union(
        warehouse.brand_mart("weekly_margin").read().selectExpr("'brand'", "*")
    )


def serve_marts(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Run a refresh and a daily job, and return the control totals after each.

    The totals are read through the catalog from a separate session.
    """
    stored = TableFolder(spark, data_dir)
    reader_session = spark.newSession()
    warehouse = Warehouse.scratch(spark, f"trial_{uuid4().hex}")

    def snapshot_totals(run_date: date) -> DataFrame:
        totals = refresh.compute_served_totals(reader_session, warehouse)
        path = f"{warehouse.root}/served/{run_date}"
        totals.select(lit(run_date).alias("run_date"), "*").write.parquet(path)
        return spark.read.parquet(path)

    refresh.refresh_marts(MartPublisher(stored, warehouse, RUN_DATE))
    initial_totals = snapshot_totals(RUN_DATE)
    daily.daily_run(stored, warehouse, *days)
    return initial_totals.union(snapshot_totals(days.last))


def _upsert(spark: SparkSession, data_dir: str, feed: Feed) -> CurrentRecords:
    stored = TableFolder(spark, data_dir)
    spec = feed.levels[0]
    records = CurrentRecords(Warehouse.scratch(spark), spec)
    _, updates = run_concurrently(
        spark,
        [
            lambda: records.merge(stored[spec.table]),
            lambda: build_feed_rows(
                stored.responses(feed), feed, [spec], stored["locations"]
            ),
        ],
    )
    records.merge(updates[spec.table])
    return records


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the stored history and return each order's latest version."""
    return _upsert(spark, data_dir, feeds.ORDER_FEED).read()


def upsert_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the time-entry feed into the stored history, applying corrections and deletions."""
    return _upsert(spark, data_dir, feeds.TIME_ENTRY_FEED).read_live()


def employee_roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an employee's details with its validity range."""
    rosters = TableFolder(spark, data_dir).responses(feeds.EMPLOYEE_FEED)
    employees = build_feed_rows(rosters, feeds.EMPLOYEE_FEED, [feeds.EMPLOYEES])[
        "employees"
    ]
    return merge_rosters(Warehouse.scratch(spark), employees)


def incremental_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales summary, merge the order feed into it and return the changed rows."""
    stored = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def publish_initial_summary() -> None:
        publisher = MartPublisher(stored, warehouse, RUN_DATE)
        publisher.tickets()
        publisher.tickets_summarized()

    def read_feed() -> dict[str, DataFrame]:
        responses = stored.responses(feeds.ORDER_FEED)
        specs = [feeds.ORDERS, feeds.CHECKS]
        return build_feed_rows(responses, feeds.ORDER_FEED, specs, stored["locations"])

    _, loaded = run_concurrently(spark, [publish_initial_summary, read_feed])
    summary = warehouse.mart("tickets_summarized")
    return update_sales_summary(summary, stored, loaded, FEED_DAYS.last)


def compact_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw tables and return before and after row counts per table and month."""
    return compact.compact_raw_tables(
        TableFolder(spark, data_dir), Warehouse.scratch(spark)
    )


def run_sql_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the example SQL mart, a weekly scorecard, after its dependencies."""
    publisher = MartPublisher(
        TableFolder(spark, data_dir), Warehouse.scratch(spark), run_date
    )
    return run_sql_marts(publisher, SqlFile.read_all(EXAMPLE_MARTS))["weekly_scorecard"]

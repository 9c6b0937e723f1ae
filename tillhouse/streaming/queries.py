"""Run each streaming job over all available data in a directory and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.loads import load_counts
from tillhouse.feeds import ALL_FEEDS, DAILY_FEEDS, RAW_TABLES
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import TableFolder
from tillhouse.streaming.daily_labor import LiveDailyLabor
from tillhouse.streaming.daily_sales import LiveDailySales
from tillhouse.streaming.feed_health import LiveFeedHealth
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.open_orders import LiveOpenOrders
from tillhouse.streaming.runner import await_streams
from tillhouse.streaming.tickets import LiveTickets


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the four raw tables and return row counts per table and batch."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streams = [
        start_ingest(
            source.stream(feed.response_table), feed, source["locations"], warehouse
        )
        for feed in DAILY_FEEDS
    ]
    await_streams(*streams)
    return load_counts(warehouse, RAW_TABLES, ["batch_id"])


def stream_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticket mart incrementally from separate order and check streams."""
    source = TableFolder(spark, data_dir)
    job = LiveTickets(Warehouse.scratch(spark))
    await_streams(job.start(source.stream("pos_orders"), source.stream("order_checks")))
    return job.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per location from order pages, applying edits, voids and deletions."""
    job = LiveDailySales(Warehouse.scratch(spark))
    await_streams(job.start(TableFolder(spark, data_dir).stream("order_pages")))
    return job.read()


def stream_daily_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hours, wages and shift counts per location from streamed time entries."""
    job = LiveDailyLabor(Warehouse.scratch(spark))
    await_streams(job.start(TableFolder(spark, data_dir).stream("time_entries")))
    return job.read()


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were opened but never closed, voided or deleted."""
    job = LiveOpenOrders(Warehouse.scratch(spark))
    await_streams(job.start(TableFolder(spark, data_dir).stream("pos_orders")))
    return job.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response, error, throttling, retry and volume metrics per feed and hour."""
    source = TableFolder(spark, data_dir)
    job = LiveFeedHealth(Warehouse.scratch(spark))
    await_streams(
        job.start({feed.name: source.stream(feed.response_table) for feed in ALL_FEEDS})
    )
    return job.read()

"""Queries for feed documents and request windows over a directory of input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.feeds import ALL_FEEDS, EMPLOYEE_FEED, ORDER_FEED, TIME_ENTRY_FEED, Feed
from tillhouse.operators.joins import union_all
from tillhouse.rules import DEFAULT_RULES, EXTRACT_OFFSET_HOURS, FEED_DAYS, DayRange
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.responses import (
    FeedReader,
    raw_reader,
    scan,
    spread,
    typed_reader,
)
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.windows import compute_window_coverage

log = logging.getLogger(__name__)

ALL_DAYS = DayRange(DEFAULT_RULES.first_summary_day, FEED_DAYS.last)

_DOCUMENT_COLUMNS = ("position", "location_id", "extract_date", "guid")


def _scan_feeds(
    source: TableFolder,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    reader_factory: Callable[[Feed], FeedReader],
) -> DataFrame:
    """Return the documents from the feeds' complete batches, and quarantine failed batches."""

    def scan_feed(feed: Feed) -> DataFrame:
        result = scan(spread(source.responses(feed)), reader_factory(feed))
        quarantine = warehouse.failed_batches(feed)
        if failed_count := quarantine.replace(result.failed_batches).rows_written:
            log.warning(
                "%d %s batches failed; reasons are in %s",
                failed_count,
                feed.name,
                quarantine.path,
            )
        return result.documents.withColumn("feed", lit(feed.name))

    return union_all(
        run_concurrently(source.spark, [partial(scan_feed, feed) for feed in feeds])
    )


def rest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document in the unpaginated time-entry and employee feeds."""
    source = TableFolder(spark, data_dir)
    feeds = [TIME_ENTRY_FEED, EMPLOYEE_FEED]
    documents = _scan_feeds(source, Warehouse.scratch(spark), feeds, raw_reader)
    return documents.select("feed", "batch_id", *_DOCUMENT_COLUMNS, "payload")


def paged_rest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document in the order feed, reading each batch to its first empty page."""
    source = TableFolder(spark, data_dir)
    documents = _scan_feeds(source, Warehouse.scratch(spark), [ORDER_FEED], raw_reader)
    return documents.select("batch_id", "page", *_DOCUMENT_COLUMNS, "payload")


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid documents from all feeds, and return them with their rejection reasons."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    documents = _scan_feeds(
        source, warehouse, ALL_FEEDS, partial(typed_reader, tables=())
    )
    rejected_df = documents.filter("reason IS NOT NULL").select(
        "feed", "batch_id", "page", *_DOCUMENT_COLUMNS, "reason", "payload"
    )
    return warehouse.quarantine("documents").replace(rejected_df).read().drop("payload")


def extract_windows(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    offset_hours: int = EXTRACT_OFFSET_HOURS,
) -> DataFrame:
    """Return the request window per location, feed and day, with its stored or fetched coverage."""
    return compute_window_coverage(TableFolder(spark, data_dir), days, offset_hours)

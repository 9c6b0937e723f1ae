"""Streaming ingestion of responses into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import Feed
from tillhouse.operators.joins import semi_join
from tillhouse.plans.load import FeedLoader
from tillhouse.sinks.table import distinct_days
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream


def start_ingest(
    responses: DataFrame,
    feed: Feed,
    locations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of one feed's responses into its raw tables.

    An extract batch's pages and retries may arrive out of order and arbitrarily late, so responses
    are buffered in an inbox table partitioned by extract date. Each micro-batch reads only its own
    dates and those recorded in the batch log for its batches, and parses only batches that have
    new responses.
    """
    inbox = warehouse.control(f"{feed.name}_inbox", "extract_date")
    loader = FeedLoader(warehouse, feed, locations)

    def merge(batch_df: DataFrame, token: str) -> None:
        inbox_snapshot = inbox.append(batch_df, token)
        new_responses = inbox_snapshot.added().read()
        extract_dates = new_responses.select("extract_date")
        if batch_log := warehouse.batch_log(feed).current():
            logged_batches = semi_join(
                batch_log.read(), new_responses.select("batch_id")
            )
            extract_dates = extract_dates.union(logged_batches.select("extract_date"))
        loader.load(inbox_snapshot.read(distinct_days(extract_dates, "extract_date")))

    return start_stream(
        responses, warehouse, f"ingest_{feed.name}", merge, every, staged=False
    )

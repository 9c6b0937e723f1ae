"""Hourly feed health metrics: responses, errors, throttling, retries and volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import hour_start
from tillhouse.functions.measures import total
from tillhouse.operators.joins import union_all
from tillhouse.schemas import LONG
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.responses import HTTP_OK, HTTP_THROTTLED, with_record_counts
from tillhouse.streaming.runner import start_stream

COLUMNS = """feed string, hour_start timestamp_ntz, response_count bigint, error_count bigint,
    throttled_count bigint, unreadable_count bigint, retry_count bigint, body_bytes bigint"""


def aggregate_hourly_health(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate batch or streaming responses, keyed by feed name, per feed and fetch hour."""
    responses_df = union_all(
        feed_df.withColumn("feed", lit(name)) for name, feed_df in responses.items()
    )
    responses_df = with_record_counts(
        responses_df.withColumn("body_bytes", octet_length("body"))
    )
    status = col("status")
    is_unreadable = (status == HTTP_OK) & isnull("record_count")
    return responses_df.groupBy(
        "feed", hour_start("fetched_at").alias("hour_start")
    ).agg(
        count("*").alias("response_count"),
        count_if(status != HTTP_OK).alias("error_count"),
        count_if(status == HTTP_THROTTLED).alias("throttled_count"),
        count_if(is_unreadable).alias("unreadable_count"),
        count_if(col("attempt") > 1).alias("retry_count"),
        total("body_bytes", LONG).alias("body_bytes"),
    )


class LiveFeedHealth:
    """Maintains hourly metrics. State is one row per feed and hour, so no watermark is needed."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._hours = warehouse.live("feed_health")

    def read(self) -> DataFrame:
        """Return the current hourly metrics."""
        return self._hours.read_or_empty(COLUMNS)

    def start(
        self, responses: Mapping[str, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over response streams keyed by feed name."""
        updates = aggregate_hourly_health(responses)
        return start_stream(updates, self.warehouse, "feed_health", self._merge, every)

    def _merge(self, batch_df: DataFrame, _token: str) -> None:
        self._hours.upsert(batch_df, batch_df.select("feed", "hour_start"))

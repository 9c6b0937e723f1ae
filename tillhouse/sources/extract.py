"""Extract feeds from the point-of-sale API into the landing zone.

Requests are planned as a DataFrame and sent from executors. Its partition count enforces the API's
concurrency limit, so run this job with speculative execution disabled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.feeds import DAILY_FEEDS, Feed
from tillhouse.operators.joins import union_all
from tillhouse.rules import EXTRACT_OFFSET_HOURS, DayRange
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sources import api
from tillhouse.sources.api import (
    ApiClient,
    ApiSettings,
    BatchRequest,
    Transport,
    http_transport,
)
from tillhouse.sources.landing import RECORD_COUNT_FIELD, LandingZone
from tillhouse.sources.responses import assess_batches
from tillhouse.sources.windows import WINDOW_KEY, build_request_windows

log = logging.getLogger(__name__)

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(api)

# Land responses in chunks of this many days, to limit the work lost if a long extract fails.
DAYS_PER_STEP = 31

# Output schema of the fetch step, with one row per response.
RESPONSE_SCHEMA = StructType(
    [
        f
        for f in [*schemas.PAGED_RESPONSES, RECORD_COUNT_FIELD]
        if f.name != "response_id"
    ]
)


def _build_query_params(feed: Feed, offset_hours: int) -> Column:
    """Build a window's query params. The API expects inclusive bounds in the extract time zone."""
    if not feed.windowed:
        return expr("cast(map() AS map<string, string>)")
    day = col("extract_date").cast("string")
    offset = f"{offset_hours:+03d}00"
    return create_map(
        lit("startDate"),
        concat(day, lit(f"T00:00:00.000{offset}")),
        lit("endDate"),
        concat(day, lit(f"T23:59:59.999{offset}")),
    )


def _get_fetchable_days(
    feed: Feed, days: DayRange, offset_hours: int, now: datetime
) -> DayRange:
    """Return the date range that is safe to fetch.

    Unfinished days are excluded because they would be landed as complete and never refetched. A
    non-windowed feed is a current snapshot, so it is fetched once and stored under the fetch date.
    """
    today = (now + timedelta(hours=offset_hours)).date()
    if not feed.windowed:
        return DayRange(today, today)
    return DayRange(days.first, min(days.last, today - timedelta(1)))


def _read_landed_batches(landing: LandingZone, feed: Feed, days: DayRange) -> DataFrame:
    pages = landing.record_counts(feed).where(col("extract_date").between(*days))
    return assess_batches(pages, feed)


def _find_pending_windows(windows: DataFrame, landed_batches: DataFrame) -> DataFrame:
    """Return the windows without a complete batch. Batch IDs are deterministic across runs."""
    return (
        windows.withColumn("batch_id", xxhash64(*WINDOW_KEY))
        .join(
            landed_batches.select("batch_id", "attempt", "failure"), "batch_id", "left"
        )
        .where("attempt IS NULL OR failure IS NOT NULL")
        .withColumn("attempt", zeroifnull("attempt") + 1)
    )


def _fetch(
    requests: DataFrame, settings: ApiSettings, transport: Transport
) -> DataFrame:
    """Return a DataFrame of API responses. Every action on it calls the API again."""
    arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

    def fetch_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (BatchRequest(**row) for chunk in chunks for row in chunk.to_pylist())
        for response in ApiClient(settings, transport).fetch(batches):
            yield pa.RecordBatch.from_pylist([response], arrow_schema)

    partitioned_requests = requests.select(*BatchRequest._fields).repartition(
        settings.concurrent_requests
    )
    return partitioned_requests.sortWithinPartitions(*WINDOW_KEY).mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )


def extract(
    locations: DataFrame,
    days: DayRange,
    settings: ApiSettings,
    landing: LandingZone,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    transport: Transport = http_transport,
    offset_hours: int = EXTRACT_OFFSET_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Fetch and land every location, feed and finished day that has no complete batch yet.

    A batch that still fails after retrying is landed as is without failing the job, and the next
    run retries it. Returns each batch in the range with its attempt, last page and any failure.
    """
    if landing.spark.conf.get("spark.speculation", "false").lower() == "true":
        log.warning(
            "speculative tasks can exceed the API's limit on concurrent requests"
        )
    fetch = partial(_fetch, settings=settings, transport=transport)
    return extract_with(fetch, locations, days, landing, feeds, offset_hours, now)


def extract_with(
    fetch: Callable[[DataFrame], DataFrame],
    locations: DataFrame,
    days: DayRange,
    landing: LandingZone,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    offset_hours: int = EXTRACT_OFFSET_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Like `extract`, but with a custom `fetch` that maps requests to `RESPONSE_SCHEMA` rows."""
    now, results = now or datetime.now(UTC), []
    for feed in feeds:
        landing.prepare(feed)
        fetchable_days = _get_fetchable_days(feed, days, offset_hours, now)
        for step_days in fetchable_days.split(DAYS_PER_STEP):
            windows = build_request_windows(
                locations, step_days, [feed], offset_hours
            ).withColumns(
                {
                    "paged": lit(feed.paged),
                    "query": _build_query_params(feed, offset_hours),
                }
            )
            fetched_df = fetch(
                _find_pending_windows(
                    windows, _read_landed_batches(landing, feed, step_days)
                )
            )
            responses = fetched_df.withColumn(
                "response_id", xxhash64("batch_id", "attempt", "page")
            )
            with scratch_folder(landing.spark) as scratch:
                landing.add(materialize(responses, scratch), feed)
        results.append(
            _read_landed_batches(landing, feed, fetchable_days).withColumn(
                "feed", lit(feed.name)
            )
        )
    return union_all(results).select(
        *WINDOW_KEY, "batch_id", "attempt", "last_page", "failure"
    )

"""Request time windows for each location and feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit

from tillhouse.feeds import DAILY_FEEDS, Feed
from tillhouse.functions.clock import shift_hours
from tillhouse.operators.joins import union_all
from tillhouse.operators.timeseries import cross_join_days
from tillhouse.rules import EXTRACT_OFFSET_HOURS, DayRange
from tillhouse.sources.tables import Tables

WINDOW_KEY = ("location_id", "feed", "extract_date")


def build_request_windows(
    locations: DataFrame,
    days: DayRange,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    offset_hours: int = EXTRACT_OFFSET_HOURS,
) -> DataFrame:
    """Return one row per location, feed and extract date, with the window bounds in UTC.

    Windows are half-open intervals [start, end), so they neither overlap nor leave gaps.
    """
    location_feeds = locations.select(
        col("external_id").alias("location_id"),
        explode(lit([feed.name for feed in feeds])).alias("feed"),
    )
    midnight = "cast(extract_date AS timestamp_ntz)"
    return cross_join_days(location_feeds, "extract_date", days).withColumns(
        {
            "window_start": shift_hours(midnight, -offset_hours),
            "window_end": shift_hours(midnight, 24 - offset_hours),
        }
    )


def compute_window_coverage(
    tables: Tables, days: DayRange, offset_hours: int = EXTRACT_OFFSET_HOURS
) -> DataFrame:
    """Count the stored rows last modified in each window and the batches fetched for it."""
    coverage_dfs = []
    for feed in DAILY_FEEDS:
        stored = tables[feed.levels[0].table].select(
            col("restaurant_external_id").alias("location_id"),
            shift_hours("modified_date", offset_hours)
            .cast("date")
            .alias("extract_date"),
        )
        fetched = tables[feed.response_table].select(
            "location_id", "extract_date", "batch_id"
        )
        coverage_dfs.append(
            union_all([stored, fetched.distinct()]).withColumn("feed", lit(feed.name))
        )
    counts = (
        union_all(coverage_dfs)
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if(col("batch_id").isNull()).alias("stored_rows"),
            count("batch_id").alias("batch_count"),
        )
    )
    windows = build_request_windows(
        tables["locations"], days, DAILY_FEEDS, offset_hours
    )
    return windows.join(counts, list(WINDOW_KEY), "left").fillna(
        0, ["stored_rows", "batch_count"]
    )

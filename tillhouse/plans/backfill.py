"""Backfill a range of extract dates from the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.audits.loads import load_counts
from tillhouse.feeds import DAILY_FEEDS, Feed
from tillhouse.plans.load import FeedLoader
from tillhouse.rules import DayRange
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone


def reload_days(
    landing: LandingZone,
    locations: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    feeds: Sequence[Feed] = DAILY_FEEDS,
) -> None:
    """Overwrite `days` in the raw tables for all locations, leaving other dates unchanged."""
    tasks = [
        partial(
            FeedLoader(warehouse, feed, locations).reload, landing.responses(feed), days
        )
        for feed in feeds
    ]
    run_concurrently(warehouse.spark, tasks)


def backfill(
    landing: LandingZone,
    locations: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    feeds: Sequence[Feed] = DAILY_FEEDS,
) -> DataFrame:
    """Run `reload_days` and return row and distinct ID counts per table, location and date.

    The report covers only `days`. Building it triggers file listing even if it is never read.
    """
    reload_days(landing, locations, warehouse, days, feeds)
    specs = [spec for feed in feeds for spec in feed.levels]
    counts = load_counts(warehouse, specs, ["location_id", "extract_date"], days)
    return counts.drop("last_modified")

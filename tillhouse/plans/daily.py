"""The daily job: load pending batches, then rebuild every mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql.functions import col, collect_set, count, lit, size

from tillhouse.feeds import DAILY_FEEDS, Feed
from tillhouse.marts.publish import MART_INPUTS, MartPublisher
from tillhouse.operators.joins import union_all
from tillhouse.operators.timeseries import cross_join_days
from tillhouse.plans.handover import copy_loads_to_database
from tillhouse.plans.item_update import update_ticket_items
from tillhouse.plans.load import FeedLoader
from tillhouse.plans.refresh import MARTS, refresh_marts
from tillhouse.plans.sql_marts import resolve_build_order, run_sql_marts
from tillhouse.plans.summary_update import keep_sales_summary
from tillhouse.rules import DEFAULT_RULES, DayRange, Rules
from tillhouse.session import run_concurrently
from tillhouse.sinks.database import Database
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import Tables
from tillhouse.sources.working import WorkingTables
from tillhouse.sql_files import SqlFile

FINISHED_DAYS = "finished_days"


def daily_run(
    stored: Tables,
    warehouse: Warehouse,
    first_day: date,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    *,
    landing: LandingZone | None = None,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    strict: bool = False,
    skip_finished: bool = False,
    extend_items: bool = False,
    update_summary: bool = False,
    sql_marts: Sequence[SqlFile] = (),
    database: Database | None = None,
) -> None:
    """Load the feeds for `first_day` through `run_date`, then refresh the marts.

    Responses are read from `landing` if given, otherwise from `stored`. Progress is tracked per
    batch, so a run can be repeated or resumed, and a retried or late-arriving batch is loaded by
    the next run that covers its date. With `skip_finished`, each feed starts at the first date on
    which its landed data differs from its batch log.

    `extend_items` and `update_summary` update the line-item mart and sales summary incrementally;
    the results match a full rebuild as long as `stored` does not change. `sql_marts` are built
    after the built-in marts. If `database` is given, each loaded batch is also appended to its raw
    tables exactly once.
    """
    resolve_build_order(sql_marts)
    days = DayRange(first_day, run_date)
    tables = WorkingTables(stored, warehouse, landing)

    def load_feed(feed: Feed) -> None:
        loader = FeedLoader(warehouse, feed, tables["locations"])
        extract_date = col("extract_date")
        responses = tables[feed.response_table].filter(extract_date.between(*days))
        if skip_finished:
            first_pending_day = loader.first_outstanding_day(responses) or run_date
            responses = responses.filter(extract_date >= first_pending_day)
        loader.load(responses)

    run_concurrently(warehouse.spark, [partial(load_feed, feed) for feed in feeds])
    publisher = MartPublisher(
        tables.pin(MART_INPUTS), warehouse, run_date, rules, strict
    )
    refresh_marts(
        publisher,
        (
            partial(update_ticket_items, stored, warehouse, rules)
            if extend_items
            else None
        ),
        (
            partial(keep_sales_summary, stored, warehouse, run_date, rules)
            if update_summary
            else None
        ),
    )
    run_sql_marts(publisher, sql_marts, reuse_published=MARTS)
    for feed in feeds if database else ():
        copy_loads_to_database(warehouse, feed, database)
    if windowed_feeds := [feed for feed in feeds if feed.windowed]:
        _record_finished_days(warehouse, days, windowed_feeds)


def _record_finished_days(
    warehouse: Warehouse, days: DayRange, feeds: Sequence[Feed]
) -> None:
    """Record the days for which every feed has loaded batches and no batch has failed."""
    logs = union_all(
        warehouse.batch_log(feed).read(days.dates()).withColumn("feed", lit(feed.name))
        for feed in feeds
    )
    finished = (
        logs.groupBy("extract_date")
        .agg(
            count("failure").alias("failures"), size(collect_set("feed")).alias("feeds")
        )
        .filter(f"failures = 0 AND feeds = {len(feeds)}")
        .select(lit(days.last).alias("run_date"), "extract_date")
    )
    date_spine = cross_join_days(
        warehouse.spark.range(1, numPartitions=1), "extract_date", days
    )
    warehouse.control(FINISHED_DAYS).upsert(finished, date_spine.select("extract_date"))


def find_unfinished_days(warehouse: Warehouse, days: DayRange) -> list[date]:
    """Return the days in the range that are missing a feed's batches or have a failed batch."""
    table = warehouse.control(FINISHED_DAYS)
    finished = (
        {row.extract_date for row in table.read().collect()}
        if table.exists()
        else set()
    )
    return [day for day in days.dates() if day not in finished]

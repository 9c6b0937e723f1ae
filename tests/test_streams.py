"""Tests that streams match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    check,
    run_duckdb_query,
    make_dataframe,
    order,
    make_order_document,
    make_pages,
    values,
    measure_job_metrics,
    write_input_tables,
)
from tillhouse.feeds import ALL_FEEDS, DAILY_FEEDS, ORDER_FEED, SELECTIONS
from tillhouse.marts import sales
from tillhouse.registry import discover_queries
from tillhouse.sinks.changes import consolidate
from tillhouse.sinks.table import Version
from tillhouse.sources.tables import TableFolder
from tillhouse.streaming.daily_labor import LiveDailyLabor
from tillhouse.streaming.daily_sales import LiveDailySales
from tillhouse.streaming.feed_health import LiveFeedHealth
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.open_orders import LiveOpenOrders
from tillhouse.streaming.runner import await_streams
from tillhouse.streaming.tickets import LiveTickets

PARTS = 3


@pytest.fixture
def arrivals(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "arrivals")


def write_landing_file(arrivals, table_name, arrow_table):
    table_dir = Path(arrivals.path) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def deliver(arrivals, data_dir, monkeypatch):
    """Stream tables in shuffled batches, restarting per batch and failing once after a commit."""
    original_commit = Version.commit

    def commit_and_crash(version):
        original_commit(version)
        raise OSError("made-up crash")

    def run(table_names, start_streams):
        shuffled = {}
        for seed, name in enumerate(table_names):
            rows = pq.read_table(f"{data_dir}/{name}.parquet")
            shuffled[name] = rows.take(
                random.Random(seed).sample(range(len(rows)), len(rows))
            )
        for batch_index in range(PARTS):
            for name, rows in shuffled.items():
                write_landing_file(arrivals, name, rows[batch_index::PARTS])
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Version, "commit", commit_and_crash)
                    await_streams(*start_streams())
            await_streams(*start_streams())

    return run


def test_ingest_retracts_attempt_when_retry_has_different_extract_date(
    warehouse, arrivals
):
    write_landing_file(arrivals, "locations", make_arrow_table("locations", []))
    for attempt, day in ((1, "2025-11-03"), (2, "2025-11-09")):
        pages = make_pages(
            1, [make_order_document(day, 1)], [], attempt=attempt, extract_date=day
        )
        write_landing_file(
            arrivals, "order_pages", make_arrow_table("order_pages", pages)
        )
        responses = arrivals.stream("order_pages")
        await_streams(
            start_ingest(responses, ORDER_FEED, arrivals["locations"], warehouse)
        )
    assert values(warehouse.raw(SELECTIONS).read(), "order_id") == [("2025-11-09",)]


def test_ticket_stream_matches_batch(warehouse, arrivals, deliver, data_dir):
    live = LiveTickets(warehouse)
    table_names = ["pos_orders", "order_checks"]
    deliver(table_names, lambda: [live.start(*map(arrivals.stream, table_names))])
    assert_tables_equal(live.read(), run_duckdb_query(data_dir, "tickets"))
    assert_tables_equal(live.read_brand(), run_duckdb_query(data_dir, "brand_tickets"))


@pytest.mark.parametrize(
    ("kind", "name", "expected"),
    [
        (LiveDailySales, "order_pages", "stream_daily_sales"),
        (LiveDailyLabor, "time_entries", "stream_daily_labor"),
        (LiveOpenOrders, "pos_orders", "stream_open_orders"),
    ],
)
def test_single_table_stream_matches_batch(
    warehouse, arrivals, deliver, data_dir, kind, name, expected
):
    deliver([name], lambda: [kind(warehouse).start(arrivals.stream(name))])
    assert_tables_equal(kind(warehouse).read(), run_duckdb_query(data_dir, expected))


def test_feed_health_stream_matches_batch(warehouse, arrivals, deliver, data_dir):
    live = LiveFeedHealth(warehouse)
    deliver(
        [feed.response_table for feed in ALL_FEEDS],
        lambda: [
            live.start({f.name: arrivals.stream(f.response_table) for f in ALL_FEEDS})
        ],
    )
    assert_tables_equal(live.read(), run_duckdb_query(data_dir, "stream_feed_health"))


def test_late_check_from_different_year_replaces_unmatched_ticket(warehouse, arrivals):
    live = LiveTickets(warehouse)

    def process_batch(orders, checks):
        write_landing_file(
            arrivals, "pos_orders", make_arrow_table("pos_orders", orders)
        )
        write_landing_file(
            arrivals, "order_checks", make_arrow_table("order_checks", checks)
        )
        await_streams(
            live.start(arrivals.stream("pos_orders"), arrivals.stream("order_checks"))
        )
        return values(live.read(), "ticket_id", "total_amount")

    assert process_batch([order("a"), order(None)], [check("c", "b", 5)]) == [
        (None, None),
        ("a", None),
    ]
    late_check = check("d", "a", 7, opened_date="2030-01-01")
    assert process_batch(
        [order("b", "2025-01-01"), order(None, None)], [late_check]
    ) == [
        (None, None),
        (None, None),
        ("a", 7),
        ("b", 5),
    ]


def test_late_check_writes_rows_only_for_affected_order(warehouse, arrivals):
    live = LiveTickets(warehouse)
    table = warehouse.live("tickets")
    write_landing_file(
        arrivals,
        "pos_orders",
        make_arrow_table("pos_orders", [order(str(n)) for n in range(200)]),
    )
    for checks, expected_count in (
        ([], 200),
        ([check("c", "7", 5)], 2),
        ([check("d", "7", None)], 1),
    ):
        write_landing_file(
            arrivals, "order_checks", make_arrow_table("order_checks", checks)
        )
        await_streams(
            live.start(arrivals.stream("pos_orders"), arrivals.stream("order_checks"))
        )
        assert table.published().rows_written == expected_count
    rows_before = values(live.read())
    assert values(live.read().filter("ticket_id = '7'"), "total_amount") == [
        (None,),
        (5,),
    ]
    consolidate(table)
    assert values(live.read()) == rows_before
    assert table.read().count() == len(rows_before) == 201


def test_ticket_microbatch_has_bounded_read_amplification(spark, warehouse, arrivals):
    live = LiveTickets(warehouse)
    table_names = ["pos_orders", "order_checks"]

    def measure_rows_read(*tables):
        for name, rows in zip(table_names, tables):
            write_landing_file(arrivals, name, make_arrow_table(name, rows))
        return measure_job_metrics(
            spark, lambda: await_streams(live.start(*map(arrivals.stream, table_names)))
        ).rows_read

    orders = [order(str(n)) for n in range(500)]
    checks = [check("c", str(n)) for n in range(500)]
    assert measure_rows_read(orders, checks) <= 7 * len(orders + checks)
    assert measure_rows_read([], [check("d", "7", 5)]) < 2.1 * len(orders + checks)
    assert live.read().count() == live.read_brand().count() == 501


def test_tickets_match_batch_with_duplicates_and_null_keys(spark, warehouse, arrivals):
    live = LiveTickets(warehouse)
    table_names = ["pos_orders", "order_checks"]
    orders = [
        order(None),
        order("a"),
        order(""),
        order(None, None),
        order("b", None),
        order("c"),
    ]
    checks = [check("c", None), check(None, "b"), check("d", "", None), check("e", "a")]
    for microbatch in ((orders[:3], checks[:2]), (orders[2:], checks[1:]), ([], [])):
        for name, rows in zip(table_names, microbatch):
            write_landing_file(arrivals, name, make_arrow_table(name, rows * 2))
        await_streams(live.start(*map(arrivals.stream, table_names)))
    expected = sales.tickets(
        make_dataframe(spark, table_names[0], orders),
        make_dataframe(spark, table_names[1], checks),
    )
    assert_tables_equal(live.read(), expected)
    assert_tables_equal(live.read_brand(), expected)


def test_update_writes_only_affected_order_and_day(warehouse, arrivals):
    live = LiveDailySales(warehouse)
    updated_order = make_order_document("7", 5, modifiedDate="2025-11-04T00:00:00")
    for documents in (
        [make_order_document(str(n), 1) for n in range(200)],
        [updated_order],
    ):
        write_landing_file(
            arrivals,
            "order_pages",
            make_arrow_table("order_pages", make_pages(1, documents)),
        )
        await_streams(live.start(arrivals.stream("order_pages")))
    assert warehouse.control("counted_orders").published().rows_written == 2
    assert values(live.read(), "order_count", "total_amount") == [(200, 204)]


def test_update_moves_sales_to_new_date_and_void_retracts_them(warehouse, arrivals):
    live = LiveDailySales(warehouse)

    def process_version(modified_day, total, **fields):
        version = make_order_document(
            "o", total, modifiedDate=f"2025-11-{modified_day}T00:00:00", **fields
        )
        write_landing_file(
            arrivals,
            "order_pages",
            make_arrow_table("order_pages", make_pages(1, [version])),
        )
        await_streams(live.start(arrivals.stream("order_pages")))
        return [
            (str(day), total)
            for day, total in values(live.read(), "business_date", "total_amount")
        ]

    assert process_version(10, 5) == [("2025-11-03", 5)]
    assert process_version(12, 8, openedDate="2025-11-05T19:00:00") == [
        ("2025-11-05", 8)
    ]
    assert process_version(14, 8, voidDate="2025-11-14T00:00:00") == []
    assert process_version(13, 9) == []


def test_stream_processes_backlog_in_microbatches_without_reopening_orders(
    warehouse, arrivals
):
    for rows in (
        [order("a", closed_date="2024-09-03")],
        [order("a"), order("b")],
        [order("b")],
    ):
        write_landing_file(arrivals, "pos_orders", make_arrow_table("pos_orders", rows))
    live = LiveOpenOrders(warehouse)
    stream = live.start(
        arrivals.stream("pos_orders", increment_size=1), every="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        assert stream.isActive
        assert sum(progress.numInputRows > 0 for progress in stream.recentProgress) == 3
    finally:
        stream.stop()
    assert values(live.read(), "order_id", "delivery_count") == [("b", 2)]


@pytest.mark.parametrize("name", discover_queries(["streaming"]))
def test_stream_without_input_files_returns_empty_table(
    spark, arrivals, tmp_path, name
):
    query = discover_queries()[name]
    write_landing_file(arrivals, "locations", make_arrow_table("locations", []))
    no_files_df = query(spark, arrivals.path)
    empty_files_df = query(spark, write_input_tables(tmp_path / "empty"))
    assert no_files_df.isEmpty()
    assert no_files_df.dtypes == empty_files_df.dtypes

"""Loads are idempotent: reruns, resumes, retries and reloads never drop or duplicate a batch."""

from __future__ import annotations

import json
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    LOCATION,
    assert_tables_equal,
    check,
    make_dataframe,
    order,
    make_order_document,
    make_pages,
    make_response,
    values,
    write_input_tables,
)
from tillhouse.audits.loads import load_counts, compute_order_batch_totals
from tillhouse.feeds import ORDER_FEED, ORDERS, RAW_TABLES
from tillhouse.plans import queries
from tillhouse.plans.backfill import backfill
from tillhouse.plans.daily import daily_run, find_unfinished_days
from tillhouse.plans.refresh import MARTS
from tillhouse.rules import DayRange
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import TableFolder

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)

FIRST_BATCH = make_pages(
    1, [make_order_document("a", 10, 20), make_order_document("bad", "ten")], []
)
SECOND_BATCH = make_pages(
    2, [make_order_document("b", 5)] * 2, [], extract_date=TUESDAY
)
EXPECTED_TOTALS = [(1, 1, 2, 2, 30), (2, 2, 2, 2, 10)]


def test_responses_round_trip_through_landing_zone(spark, tmp_path):
    bodies = [None, "", '["line\\nbreak"]\r\n', "맵게 🙂\u2028", "long " * 5_000_000]
    responses = make_dataframe(
        spark,
        "order_pages",
        make_pages(1, *bodies, fetched_at="2025-03-09 02:30:00.123456"),
    )
    landing = LandingZone(spark, tmp_path)
    landing.add(responses, ORDER_FEED)
    assert_tables_equal(landing.responses(ORDER_FEED), responses)


def test_reload_overwrites_only_target_partitions_even_when_empty(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path / "landing")
    locations = make_dataframe(spark, "locations", [LOCATION])
    landing.add(
        make_dataframe(spark, "order_pages", FIRST_BATCH + SECOND_BATCH), ORDER_FEED
    )
    backfill(landing, locations, warehouse, DayRange(MONDAY, TUESDAY), [ORDER_FEED])
    assert values(compute_order_batch_totals(warehouse)) == EXPECTED_TOTALS
    tuesday_files = warehouse.raw(ORDERS).read([TUESDAY]).inputFiles()

    landing.add(
        make_dataframe(spark, "order_pages", make_pages(1, [], attempt=2)), ORDER_FEED
    )
    report = backfill(
        landing, locations, warehouse, DayRange(MONDAY, MONDAY), [ORDER_FEED]
    )
    assert report.isEmpty()
    assert values(compute_order_batch_totals(warehouse)) == EXPECTED_TOTALS[1:]
    assert warehouse.raw(ORDERS).read().inputFiles() == tuesday_files


def test_loading_range_twice_computes_report_once(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, order_pages=make_pages(1, [make_order_document(None)] * 2, [])
    )
    with patch(
        "tillhouse.plans.backfill.load_counts", wraps=load_counts
    ) as load_counts_spy:
        report = queries.backfill(spark, folder)
    assert values(report) == [("pos_orders", "north", MONDAY, 2, 0)]
    assert load_counts_spy.call_count == 1
    assert load_counts_spy.call_args.args[0].raw(ORDERS).published().number == 2


def test_incremental_runs_and_reruns_match_single_run(spark, tmp_path):
    late_order = make_order_document(
        "late", 7, openedDate="2025-10-20T19:00:00.000+0000"
    )
    time_entry = {
        "guid": "t",
        "deleted": False,
        "businessDate": 20251103,
        "regularHours": 2,
    }
    folder = write_input_tables(
        tmp_path / "tables",
        locations=[LOCATION],
        pos_orders=[order("stored")],
        order_checks=[check("c", "stored")],
        order_pages=FIRST_BATCH
        + SECOND_BATCH
        + make_pages(3, [late_order], [], extract_date=TUESDAY)
        + make_pages(4, "oops"),
        time_entry_responses=[
            make_response(1, [time_entry]),
            make_response(2, [time_entry], extract_date="2025-11-05"),
        ],
    )
    source_tables = TableFolder(spark, folder)
    single_run = Warehouse(spark, tmp_path / "a")
    incremental = Warehouse(spark, tmp_path / "b")
    daily_run(source_tables, single_run, MONDAY, TUESDAY)

    daily_run(source_tables, incremental, MONDAY, MONDAY, extend_items=True)
    # Batch 4 failed on Monday, and Tuesday has not been run yet.
    assert find_unfinished_days(incremental, DayRange(MONDAY, TUESDAY)) == [
        MONDAY,
        TUESDAY,
    ]
    daily_run(source_tables, incremental, TUESDAY, TUESDAY, extend_items=True)
    assert_tables_equal(
        incremental.mart("ticket_items").read(), single_run.mart("ticket_items").read()
    )
    daily_run(source_tables, incremental, MONDAY, TUESDAY)

    for spec in RAW_TABLES:
        assert_tables_equal(incremental.raw(spec).read(), single_run.raw(spec).read())
    for mart in MARTS:
        assert_tables_equal(incremental.mart(mart).read(), single_run.mart(mart).read())
        assert_tables_equal(
            incremental.brand_mart(mart).read(), single_run.brand_mart(mart).read()
        )
    days_with_sales = (
        single_run.mart("tickets_summarized").read().filter("ticket_count > 0")
    )
    assert values(days_with_sales, "business_date", "total_ticket_amount") == [
        (date(2024, 9, 2), 10),
        (date(2025, 10, 20), 7),
        (MONDAY, 35),
    ]

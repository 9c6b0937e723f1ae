"""Test that the daily job marks only loaded days as finished and refreshes downstream tables."""

from __future__ import annotations

from datetime import date
from graphlib import CycleError

import pytest

from tests.support import (
    LOCATION,
    assert_tables_equal,
    check,
    make_dataframe,
    order,
    make_order_document,
    make_pages,
    values,
    write_input_tables,
)
from tillhouse.feeds import ORDER_FEED, ORDERS, SELECTIONS, TIME_ENTRY_FEED
from tillhouse.plans.daily import daily_run, find_unfinished_days
from tillhouse.plans.queries import refresh_marts, serve_marts
from tillhouse.plans.refresh import MARTS, compute_control_totals
from tillhouse.rules import FEED_DAYS, Rules
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import TableFolder
from tillhouse.sql_files import SqlFile

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)
RULES = Rules(first_summary_day=MONDAY)

FIRST_BATCH = make_pages(1, [make_order_document("first", 1)], [])
LATE_BATCH = make_pages(2, [make_order_document("late", 20)], [], attempt=2)
TUESDAY_BATCH = make_pages(
    3, [make_order_document("next", 300)], [], extract_date=TUESDAY
)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> TableFolder:
    history = {
        "pos_orders": [order("old"), order("void", void_date="2024-09-03")],
        "order_checks": [check("c", "old")],
        "order_check_selections": [
            {"order_id": order_id, "price": 1, "tax": 2} for order_id in ("old", "void")
        ],
    }
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("stored"), locations=[LOCATION], **history
    )
    return TableFolder(spark, input_dir)


@pytest.mark.parametrize(
    ("on_monday", "unfinished", "total"),
    [
        (make_pages(2, "down", status=500), [MONDAY], 320),
        (FIRST_BATCH, [], 321),
        ([], [MONDAY], 320),
    ],
    ids=["a later retry", "a late batch", "a day not yet fetched"],
)
def test_incremental_runs_match_full_load(
    spark, stored, tmp_path, on_monday, unfinished, total
):
    landing = LandingZone(spark, tmp_path / "landing")
    incremental = Warehouse(spark, tmp_path / "a")
    full_load = Warehouse(spark, tmp_path / "b")

    def land_and_run(warehouse, responses, run_date, **options):
        landing.add(make_dataframe(spark, "order_pages", responses), ORDER_FEED)
        options |= {"landing": landing, "feeds": [ORDER_FEED]}
        daily_run(stored, warehouse, MONDAY, run_date, RULES, **options)
        return find_unfinished_days(warehouse, FEED_DAYS._replace(last=run_date))

    assert (
        land_and_run(
            incremental, on_monday, MONDAY, skip_finished=True, update_summary=True
        )
        == unfinished
    )
    assert (
        land_and_run(
            incremental,
            LATE_BATCH + TUESDAY_BATCH,
            TUESDAY,
            skip_finished=True,
            update_summary=True,
        )
        == []
    )
    land_and_run(full_load, [], TUESDAY)
    assert_tables_equal(incremental.raw(ORDERS).read(), full_load.raw(ORDERS).read())
    for mart in MARTS:
        assert_tables_equal(incremental.mart(mart).read(), full_load.mart(mart).read())
    changes_df = incremental.audit("sales_summary_changes").read()
    assert values(changes_df, "change_type", "new_total_amount") == [
        ("insert", 0),
        ("update", total),
    ]


def test_served_control_totals_match_standalone_runs(spark, warehouse, data_root):
    input_dir = str(data_root / "sf0.001")
    served_df = serve_marts(spark, input_dir)
    daily_run(TableFolder(spark, input_dir), warehouse, *FEED_DAYS)
    for day, totals_df in zip(
        FEED_DAYS, (refresh_marts(spark, input_dir), compute_control_totals(warehouse))
    ):
        item_totals_df = totals_df.filter("scope = 'all' AND mart = 'ticket_items'")
        expected_df = totals_df.union(
            item_totals_df.replace("ticket_items", "vw_ticket_items")
        )
        assert_tables_equal(
            served_df.filter(served_df.run_date == day).drop("run_date"), expected_df
        )


def test_empty_marts_have_zero_control_totals(spark, tmp_path):
    served_df = serve_marts(spark, write_input_tables(tmp_path))
    assert (
        values(served_df, "row_count", "business_count", "control_total")
        == [(0, 0, 0)] * 22
    )


def test_rejects_sql_mart_dependency_cycle_before_loading(stored, warehouse):
    cyclic_marts = [SqlFile("a", "SELECT 1", ("b",)), SqlFile("b", "SELECT 1", ("a",))]
    with pytest.raises(CycleError):
        daily_run(stored, warehouse, MONDAY, MONDAY, sql_marts=cyclic_marts)
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    "spec",
    [
        {"field": {}},
        {"fields": {"orders": {}}},
        {"fields": {"pos_orders": {"no_such_column": "x"}}},
        {"fields": {"pos_orders": {"source": "it's"}}},
        {"tables": {"order_checks": {"parent": "pos_orders"}}},
    ],
)
def test_rejects_invalid_load_spec(spec):
    with pytest.raises(ValueError):
        ORDER_FEED.with_settings(spec)

"""Merge results are independent of input order and batching."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_tables_equal,
    check,
    run_duckdb_query,
    make_time_entry,
    make_dataframe,
    order,
    values,
)
from tillhouse.feeds import (
    CHECKS,
    EMPLOYEE_FEED,
    EMPLOYEES,
    ORDER_FEED,
    ORDERS,
    TIME_ENTRIES,
)
from tillhouse.marts import sales
from tillhouse.plans.roster_history import merge_rosters
from tillhouse.plans.summary_update import update_sales_summary
from tillhouse.plans.upsert import CurrentRecords
from tillhouse.rules import FEED_DAYS, RUN_DATE
from tillhouse.sources.responses import build_feed_rows
from tillhouse.sources.tables import TableFolder

OLD = [
    make_time_entry(
        "corrected", modified_date="2024-09-01", regular_hours=9, job_id="cook"
    ),
    make_time_entry("removed", modified_date="2024-09-01"),
    make_time_entry("tied", modified_date="2024-10-01", regular_hours=2),
    make_time_entry("undated", modified_date=None, regular_hours=9),
    make_time_entry(None),
]
NEW_ENTRIES = [
    make_time_entry("corrected", modified_date="2024-11-01", regular_hours=4),
    make_time_entry("removed", modified_date="2024-11-01", deleted=True),
    make_time_entry("tied", modified_date="2024-10-01", regular_hours=1),
    make_time_entry("undated", modified_date="2024-08-01", regular_hours=3),
]


@pytest.mark.parametrize(
    "groups", [[OLD + NEW_ENTRIES], [OLD, NEW_ENTRIES, OLD], [NEW_ENTRIES, OLD]]
)
def test_upsert_keeps_latest_version_and_preserves_deletes(spark, warehouse, groups):
    records = CurrentRecords(warehouse, TIME_ENTRIES)
    for rows in groups:
        records.merge(make_dataframe(spark, "time_entries", rows))
    assert values(records.read_live(), "time_entry_id", "regular_hours", "job_id") == [
        ("corrected", 4, None),
        ("tied", 2, None),
        ("undated", 3, None),
    ]
    assert records.without_id.read().count() == 1


def test_roster_merge_is_order_independent_and_idempotent(spark, warehouse, data_dir):
    rosters = TableFolder(spark, data_dir).responses(EMPLOYEE_FEED)
    employees = build_feed_rows(rosters, EMPLOYEE_FEED, [EMPLOYEES])["employees"]
    is_early = "extract_date < '2025-11-20'"
    is_late = "extract_date > '2025-12-10'"
    for predicate in (
        is_early,
        is_late,
        f"NOT ({is_early} OR {is_late})",
        is_late,
        "false",
    ):
        history = merge_rosters(warehouse, employees.filter(predicate))
    assert_tables_equal(history, run_duckdb_query(data_dir, "employee_roster_history"))


def rebuild_sales_summary(tables, run_date):
    tickets = sales.tickets(tables["pos_orders"], tables["order_checks"])
    return sales.tickets_summarized(tickets, tables["us_holidays"], run_date)


def test_incremental_summary_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, data_dir
):
    source_tables = TableFolder(spark, data_dir)
    summary = warehouse.mart("tickets_summarized")
    new_tables = build_feed_rows(
        source_tables.responses(ORDER_FEED),
        ORDER_FEED,
        [ORDERS, CHECKS],
        source_tables["locations"],
    )
    summary.replace(rebuild_sales_summary(source_tables, RUN_DATE))
    assert not update_sales_summary(
        summary, source_tables, new_tables, FEED_DAYS.last
    ).isEmpty()
    assert update_sales_summary(
        summary, source_tables, new_tables, FEED_DAYS.last
    ).isEmpty()
    assert_tables_equal(summary.read(), run_duckdb_query(data_dir, "daily_run"))


def test_incremental_summary_includes_existing_rows_in_joins_and_new_dates(
    spark, warehouse
):
    def make_tables(orders, checks):
        return {
            "pos_orders": make_dataframe(spark, "pos_orders", orders),
            "order_checks": make_dataframe(spark, "order_checks", checks),
            "us_holidays": make_dataframe(spark, "us_holidays"),
        }

    old = [order("unbilled"), order("ahead", "2024-09-05 19:00")], [
        check("early", "new", 3)
    ]
    new = (
        [
            order("new", "2024-09-03 19:00"),
            order(None, "2024-09-01 19:00"),
            order("nameless", restaurant_name=None),
            order("undated", None, restaurant_name="Opening Soon"),
        ],
        [check("late", "unbilled", 8)],
    )
    summary = warehouse.mart("tickets_summarized")
    run_date = date(2024, 9, 6)
    summary.replace(rebuild_sales_summary(make_tables(*old), date(2024, 9, 4)))
    update_sales_summary(summary, make_tables(*old), make_tables(*new), run_date)
    assert_tables_equal(
        summary.read(),
        rebuild_sales_summary(make_tables(old[0] + new[0], old[1] + new[1]), run_date),
    )

"""Tests for business rule edge cases and mart publishing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    check,
    make_time_entry,
    make_dataframe,
    order,
    values,
    write_input_tables,
)
from tillhouse.marts import labor, sales
from tillhouse.marts.publish import TICKET_ITEMS_VIEW, MartPublisher
from tillhouse.marts.views import PublishedMarts, open_marts
from tillhouse.operators.keys import KeyViolation
from tillhouse.plans.refresh import compute_control_totals, refresh_marts
from tillhouse.rules import Rules
from tillhouse.sources.tables import TableFolder

RUN_DATE = date(2024, 9, 3)

# (local clock-in, local clock-out, clock-out day offset, regular hours, morning flag, evening flag)
SHIFTS = [
    ("09:00:00", "15:00:00", 0, 6, True, False),
    ("10:00:00", "21:00:00", 0, 8, True, True),
    ("12:00:00", "17:00:00", 0, 5, True, False),
    ("12:00:01", "17:00:00", 0, 5, False, False),
    ("12:30:00", "16:00:00", 0, 3.5, True, False),
    ("14:00:00", "16:00:00", 0, 2, True, True),
    ("15:00:01", "19:59:59", 0, 5, False, False),
    ("16:00:00", "20:00:00", 0, 4, False, True),
    ("16:00:00", "23:59:59.999999", 0, 8, False, True),
    ("18:00:00", "01:00:00", 1, 7, False, True),
    ("18:00:00", "01:00:00", 2, 8, False, False),
    ("09:00:00", "09:59:00", 0, 0.99, False, False),
    ("09:00:00", "10:00:00", 0, -0.5, True, False),
    ("09:00:00", None, 0, 4, True, False),
    ("09:00:00", "21:00:00", 0, None, False, False),
]


def local_to_utc(local_time: str | None, day_offset: int = 0) -> datetime | None:
    if local_time is None:
        return None
    return datetime.fromisoformat(f"2024-09-02 {local_time}") + timedelta(
        day_offset, hours=7
    )


def tickets(spark, orders, checks=()):
    return sales.tickets(
        make_dataframe(spark, "pos_orders", orders),
        make_dataframe(spark, "order_checks", checks),
    )


def build_sales_summary(spark, orders, checks=(), holidays=(), run_date=RUN_DATE):
    holidays_df = make_dataframe(
        spark, "us_holidays", [{"holiday_date": day} for day in holidays]
    )
    return sales.tickets_summarized(
        tickets(spark, orders, checks), holidays_df, run_date
    )


def make_publisher(warehouse, folder, strict=False, rules=Rules(), **tables):
    source_tables = TableFolder(warehouse.spark, write_input_tables(folder, **tables))
    return MartPublisher(source_tables, warehouse, RUN_DATE, rules, strict)


def test_shift_flags(spark):
    rows = [
        make_time_entry(
            f"{n:02}",
            in_date=local_to_utc(start),
            out_date=local_to_utc(end, days),
            regular_hours=hours,
        )
        for n, (start, end, days, hours, _, _) in enumerate(SHIFTS)
    ]
    entries = labor.get_non_deleted_entries(make_dataframe(spark, "time_entries", rows))
    flags = values(
        entries, "staff_time_entry_id", "worked_morning_shift", "worked_evening_shift"
    )
    assert [row[1:] for row in flags] == [shift[4:] for shift in SHIFTS]


def test_tickets_include_only_known_valid_orders(spark):
    orders = [
        order("deleted", deleted=True),
        order("test", created_in_test_mode=True),
        order("void", void_date="2024-09-02 20:00"),
        order("unknown", deleted=None),
        order("only flagged", voided=True),
    ]
    assert values(tickets(spark, orders), "ticket_id") == [("only flagged",)]


def test_evenly_split_checks_are_deduplicated_and_null_keys_do_not_join(spark):
    orders = [
        order("even"),
        order("even"),
        order("uneven"),
        order("unbilled"),
        order(None),
    ]
    checks = [
        check("a", "even", 10),
        check("b", "even", 10),
        check("c", "uneven", 10),
        check("d", "uneven", 20, voided=True),
        check("e", None, 99),
    ]
    assert values(tickets(spark, orders, checks), "ticket_id", "total_amount") == [
        (None, None),
        ("even", 10),
        ("unbilled", None),
        ("uneven", 10),
        ("uneven", 20),
    ]


def test_duplicates_fan_out_in_ticket_items_but_not_current_ticket_items(spark):
    orders = make_dataframe(spark, "pos_orders", [order("o")] * 2)
    line = {"selection_id": "s", "order_id": "o", "price": 20, "tax": 2, "quantity": 3}
    lines = make_dataframe(
        spark, "order_check_selections", [line, line, {"selection_id": "orphan"}]
    )
    assert values(sales.ticket_items(lines, orders), "item_total_amount") == [(22,)] * 4
    assert values(sales.current_ticket_items(lines, orders), "selection_id") == [("s",)]


def test_meal_period_bounds_are_inclusive_and_date_rolls_over_at_local_midnight(spark):
    local_times = "10:59:59 11:00:00 14:00:00 14:00:01 16:59:59 17:00:00 22:00:00 22:00:01 23:59:59"
    orders = [
        order(local_time, local_to_utc(local_time))
        for local_time in local_times.split()
    ]
    result = build_sales_summary(
        spark, [*orders, order("midnight", local_to_utc("00:00:00", 1))]
    )
    counts = values(
        result,
        "business_date",
        "ticket_count",
        "lunch_ticket_count",
        "dinner_ticket_count",
    )
    assert [row[1:] for row in counts] == [(0, 0, 0), (9, 2, 2), (1, 0, 0)]


def test_every_business_name_has_full_date_series_even_without_sales_in_range(spark):
    orders = [
        order("a"),
        order("b", "2020-01-01 12:00", restaurant_name="Early"),
        order("c", "2030-01-01 12:00", restaurant_name="Late"),
        order("d", None, restaurant_name="Undated"),
        order("e", restaurant_name="Nowhere", restaurant_address=None),
    ]
    totals = (
        build_sales_summary(spark, orders)
        .groupBy("business_name")
        .agg({"*": "count", "ticket_count": "sum"})
    )
    assert values(totals, "business_name", "count(1)", "sum(ticket_count)") == [
        ("Corner Mart", 3, 1),
        ("Early", 3, 0),
        ("Late", 3, 0),
        ("Nowhere", 3, 0),
        ("Undated", 3, 0),
    ]


def test_duplicate_holidays_add_no_rows_and_early_run_keeps_start_date(spark):
    holidays = ["2024-09-01", "2024-09-01", None]
    result = build_sales_summary(
        spark, [order("o")], holidays=holidays, run_date=date(2024, 1, 1)
    )
    assert values(result, "business_date", "is_holiday") == [(date(2024, 9, 1), True)]


def test_business_type_matches_brand_substring_and_brand_copy_matches_prefix(
    warehouse, tmp_path
):
    names = [
        "100% DELI",
        "100% Delight",
        "The 100% Deli",
        " 100% Deli",
        "1000 Deli",
        None,
    ]
    orders = [order(str(n), restaurant_name=name) for n, name in enumerate(names)]
    publisher = make_publisher(
        warehouse, tmp_path, rules=Rules(brand="100% Deli"), pos_orders=orders
    )
    types = [
        business_type
        for _, business_type in values(
            publisher.tickets(), "ticket_id", "business_type"
        )
    ]
    assert types == ["GROCERY"] * 4 + ["RESTAURANT"] * 2
    assert values(publisher.brand_copy("tickets"), "ticket_id") == [("0",), ("1",)]


def test_strict_mode_reports_key_violations_and_preserves_existing_table(
    warehouse, tmp_path
):
    make_publisher(
        warehouse, tmp_path / "a", True, time_entries=[make_time_entry("t")] * 2
    ).staff_time_entry()
    invalid_entries = [
        make_time_entry("t"),
        make_time_entry("t", regular_hours=7),
        make_time_entry(None),
    ]

    with pytest.raises(KeyViolation):
        make_publisher(
            warehouse, tmp_path / "b", True, time_entries=invalid_entries
        ).staff_time_entry()
    assert warehouse.mart("staff_time_entry").read().count() == 1
    assert values(warehouse.audit("staff_time_entry_key_violations").read()) == [
        (None, 1),
        ("t", 2),
    ]

    assert (
        make_publisher(warehouse, tmp_path / "c", time_entries=invalid_entries)
        .staff_time_entry()
        .count()
        == 3
    )


def test_second_refresh_overwrites_all_ten_tables(spark, warehouse, data_root):
    publisher = MartPublisher(
        TableFolder(spark, data_root / "sf0.001"), warehouse, date(2025, 11, 3)
    )
    refresh_marts(publisher)
    initial_totals = values(compute_control_totals(warehouse))
    refresh_marts(publisher)
    assert values(compute_control_totals(warehouse)) == initial_totals
    assert (
        spark.table(TICKET_ITEMS_VIEW).count()
        == warehouse.mart("ticket_items").read().count()
    )

    files = sorted(warehouse.mart("staff_shift_summarized").read().inputFiles())
    days = [
        day
        for file in files
        for day in pq.ParquetFile(file).read()["shift_date"].to_pylist()
    ]
    assert days and days == sorted(days)


def test_published_marts_match_computed_views(spark, warehouse, data_dir):
    computed = open_marts(spark, data_dir)
    refresh_marts(MartPublisher(computed.tables, warehouse, computed.run_date))
    published = PublishedMarts(computed.tables, warehouse=warehouse)
    for view in ("tickets", "entries", "sales_series", "labor_series"):
        assert_tables_equal(getattr(published, view)(), getattr(computed, view)())

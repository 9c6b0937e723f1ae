"""Test reports at boundary values that sample and random data rarely cover."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tests.support import check, make_time_entry, order, values, write_input_tables
from tillhouse.audits import integrity
from tillhouse.audits.queries import primary_key_check
from tillhouse.reports import menu, queries


def test_unusual_sales_days_flags_only_days_beyond_five_deviations(spark, tmp_path):
    # The median is 100.10 and the median absolute deviation is 0.10; neither is exact as a double.
    amounts = ["99.59", "100.00", "100.10", "100.10", "100.10", "100.20", "100.60"]
    mondays = [date(2024, 9, 2) + timedelta(weeks=n) for n in range(len(amounts))]
    input_dir = write_input_tables(
        tmp_path,
        pos_orders=[order(str(day), f"{day} 19:00") for day in mondays],
        order_checks=[
            check(None, str(day), amount) for day, amount in zip(mondays, amounts)
        ],
    )
    assert values(queries.unusual_sales_days(spark, input_dir), "sales_amount") == [
        (Decimal("99.59"),)
    ]


def test_hourly_staffing_excludes_shifts_over_24_hours_and_counts_overlaps_once(
    spark, tmp_path
):
    entries = [
        make_time_entry("whole day", out_date="2024-09-03 16:00:00"),
        make_time_entry("inside it"),
        make_time_entry("forgotten", employee_id="bob", out_date="2024-09-03 16:00:01"),
    ]
    staffing_df = queries.hourly_staffing(
        spark, write_input_tables(tmp_path, time_entries=entries)
    )
    assert values(staffing_df, "staff_count", "staff_seconds") == [(1, 3600)] * 24


def test_bundle_support_threshold_counts_single_item_orders(spark):
    items_expr = "if(id < 7, array('a', 'b'), if(id < 13, array('c', 'd'), array('e')))"

    def find_bundles(order_count):
        lines_df = spark.range(order_count).selectExpr(
            "string(id) AS order_id",
            f"explode({items_expr}) AS item_id",
            "false AS voided",
        )
        return values(menu.find_frequent_bundles(lines_df), "item_ids", "basket_count")

    assert find_bundles(3_000) == [("a,b", 7), ("c,d", 6)]
    assert find_bundles(3_001) == [("a,b", 7)]


def test_primary_key_check_fails_only_on_labor_key_violations(spark, tmp_path):
    sales_tables = {
        "pos_orders": [order("o")],
        "order_checks": [check("a", "o", 1), check("b", "o", 2)],
    }
    for name, entries, should_pass in (
        ("a", [make_time_entry("t")] * 2, True),
        ("b", [make_time_entry(None)], False),
    ):
        violations_df = primary_key_check(
            spark,
            write_input_tables(tmp_path / name, time_entries=entries, **sales_tables),
        )
        assert not violations_df.isEmpty()
        assert integrity.passes_key_checks(violations_df) is should_pass

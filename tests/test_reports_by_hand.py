"""Test reports and audits against hand-computed results for ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    check,
    make_time_entry,
    sort_rows,
    order,
    make_order_document,
    make_pages,
    make_response,
    values,
    write_input_tables,
)
from tillhouse.registry import discover_queries

SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
MONDAY = date(2024, 9, 2)
GRILL = {"restaurant_external_id": "south", "restaurant_name": "Grill"}
LATER = {"modified_date": "2025-01-01"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and collects selected columns."""

    def run_query(name: str, columns: str, **tables) -> list[tuple]:
        return values(
            discover_queries()[name](spark, write_input_tables(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def line(selection_id, price, order_id="o", **extra_fields) -> dict:
    return {
        "selection_id": selection_id,
        "order_id": order_id,
        "price": price,
        **extra_fields,
    }


def make_daily_sales(amounts_by_day: dict) -> dict:
    """Build input tables with one single-check order at local noon on each given day."""
    return {
        "pos_orders": [order(str(day), f"{day} 19:00") for day in amounts_by_day],
        "order_checks": [
            check(None, str(day), amount) for day, amount in amounts_by_day.items()
        ],
    }


def test_sales_rollup_counts_distinct_orders_at_every_level(run):
    orders = [
        order("a"),
        order("a", "2024-10-01 07:00"),
        order("a", **GRILL),
        order(None, None),
    ]
    orders.append(order("b", "2024-10-01 06:59:59"))
    columns = (
        "level business_type business_id month ticket_count order_count total_amount"
    )
    checks = [check("1", "a", 1), check("2", "a", 2)]
    assert run("sales_rollup", columns, pos_orders=orders, order_checks=checks) == [
        ("business", "GROCERY", "north", None, 5, 2, 6),
        ("business", "RESTAURANT", "south", None, 2, 1, 3),
        ("month", "GROCERY", "north", None, 0, 0, 0),
        ("month", "GROCERY", "north", SEPTEMBER, 3, 2, 3),
        ("month", "GROCERY", "north", OCTOBER, 2, 1, 3),
        ("month", "RESTAURANT", "south", SEPTEMBER, 2, 1, 3),
        ("total", None, None, None, 7, 2, 9),
        ("type", "GROCERY", None, None, 5, 2, 6),
        ("type", "RESTAURANT", None, None, 2, 1, 3),
    ]


def test_order_type_mix_uses_inclusive_daypart_bounds(run):
    opened_times = [
        "02 17:59:59",
        "02 18:00:00",
        "02 21:00:00",
        "02 21:00:01",
        "03 00:00:00",
        "03 05:00:00",
    ]
    sources = ["Web", " web ", "WEB", None, "", "  "]
    orders = [
        order(str(n), f"2024-09-{opened_times[n]}", source=sources[n]) for n in range(6)
    ]
    checks = [check(None, str(n), amount) for n, amount in enumerate([1, 2, 3, -1, 5])]
    columns = "channel daypart ticket_count total_amount sales_share"
    assert run("order_type_mix", columns, pos_orders=orders, order_checks=checks) == [
        ("unknown", "dinner", 2, 5, 0.5),
        ("unknown", "other", 1, -1, -0.1),
        ("web", "lunch", 2, 5, 0.5),
        ("web", "other", 1, 1, 0.1),
    ]


def test_holiday_lift_baseline_excludes_other_holidays_and_days_before_the_series(run):
    week = timedelta(7)
    holidays = [
        {"holiday_date": day}
        for day in (MONDAY, MONDAY, MONDAY + week, date(2025, 6, 2))
    ]
    sales_tables = make_daily_sales(
        {MONDAY: 30, MONDAY + 2 * week: 12, MONDAY + 4 * week: 6, MONDAY + 5 * week: 2}
    )
    columns = "business_date sales_amount baseline_days baseline_amount lift"
    assert run("holiday_sales_lift", columns, us_holidays=holidays, **sales_tables) == [
        (MONDAY, 30, 3, 6.0, 5.0),
        (MONDAY + week, 0, 4, 5.0, 0.0),
        (date(2025, 6, 2), 0, 8, 0.0, None),
    ]


def test_zero_sales_runs_ignore_location_renames(run):
    orders = [order("a"), order("b", "2024-09-04 19:00", restaurant_name="Renamed")]
    orders.append(order("c", restaurant_external_id="nameless", restaurant_name=None))
    gap_date = date(2024, 9, 3)
    end_date = date(2025, 11, 3)
    assert run("zero_sales_runs", "", pos_orders=orders) == [
        ("nameless", SEPTEMBER, end_date, 429, True),
        ("north", SEPTEMBER, SEPTEMBER, 1, False),
        ("north", gap_date, gap_date, 1, False),
        ("north", date(2024, 9, 5), end_date, 425, True),
    ]


def test_top_items_break_ties_by_code_point(run):
    lines = [line(item, 5, item_id=item) for item in "abcdefghiZ"]
    names = ["tea", "Tea", None, None]
    lines += [
        line(f"t{n}", 2, item_id="t", display_name=names[n], quantity=3)
        for n in range(4)
    ]
    lines += [
        line("void", 99, item_id="i", voided=True),
        line("refund", -1, item_id="a"),
    ]
    columns = "item_rank item_id item_name line_count quantity revenue"
    assert run(
        "top_items", columns, pos_orders=[order("o")], order_check_selections=lines
    ) == [
        (1, "t", "Tea", 4, 12, 8),
        *[(rank, item, None, 1, 0, 5) for rank, item in enumerate("Zbcdefghi", 2)],
    ]


def test_category_sales_weeks_start_at_local_midnight(run):
    orders = [
        order("o"),
        order("p", "2024-09-09 06:59:59"),
        order("q", "2024-09-09 07:00"),
    ]
    lines = [
        line("1", 3, item_id="x", sales_category_id="food"),
        line("2", 1),
        line("4", None, "q"),
    ]
    lines += [
        line("3", None, "p", item_id="x", sales_category_id="food"),
        line("5", 9, voided=True),
    ]
    columns = (
        "week_start sales_category_id order_count item_count revenue revenue_share"
    )
    assert run(
        "category_sales", columns, pos_orders=orders, order_check_selections=lines
    ) == [
        (MONDAY, None, 1, 0, 1, 0.25),
        (MONDAY, "food", 2, 1, 3, 0.75),
        (date(2024, 9, 9), None, 1, 0, 0, None),
    ]


def test_voids_and_discounts_ignore_surcharges_and_voided_discounts(run):
    lines = [
        line("1", 4, voided=True, pre_discount_price=9),
        line("2", 3, pre_discount_price=5),
    ]
    lines += [line("3", 6, pre_discount_price=5), line("4", None, pre_discount_price=5)]
    tables = {"pos_orders": [order("o", server_id="ann"), order("p")]}
    tables["order_check_selections"] = [*lines, line("5", 1, "p")]
    assert run("voids_and_discounts", "", **tables) == [
        ("north", None, 1, 0, 0, 0, 0.0, 0.2),
        ("north", "ann", 4, 1, 4, 2, 0.25, 0.2),
    ]


def test_labor_vs_sales_does_not_duplicate_rows_for_renamed_locations(run):
    orders = [order("a"), order("b", restaurant_name="Renamed")]
    tables = {
        "pos_orders": orders,
        "order_checks": [check("1", "a", 100), check("2", "b", 140)],
    }
    entries = [
        make_time_entry("t"),
        make_time_entry("u", restaurant_name="Renamed"),
        make_time_entry("v", **GRILL),
    ]
    rows = run("labor_vs_sales", "", time_entries=entries, **tables)
    assert len(rows) == 2 * 429
    assert [row for row in rows if row[1] <= MONDAY] == [
        ("north", SEPTEMBER, 0, 0, 0, None, None, None, None, False),
        ("north", MONDAY, 240, 12, 120, 0.5, 20.0, 1.0, None, False),
        ("south", SEPTEMBER, 0, 0, 0, None, None, None, None, False),
        ("south", MONDAY, 0, 6, 60, None, 0.0, 0.0, None, False),
    ]


def test_weekly_pay_rounds_once_and_applies_corrections(run):
    short_shift = {
        "regular_hours": "0.0004",
        "overtime_hours": "0.0005",
        "non_cash_tips": 1,
    }
    entries = [
        make_time_entry("a", **short_shift),
        make_time_entry("b", business_date="2024-09-08", **short_shift, **GRILL),
    ]
    entries += [
        make_time_entry("c"),
        make_time_entry("c", hourly_wage=None, regular_hours=-1, **LATER),
    ]
    entries += [
        make_time_entry("d"),
        make_time_entry("d", deleted=True),
        make_time_entry("e", employee_id=""),
        make_time_entry(None),
    ]
    assert run("weekly_staff_pay", "", time_entries=entries) == [
        ("ann", MONDAY, 3, 1, *map(Decimal, ["-0.9992", "0.001", "0.01", "0.02", "2"]))
    ]


def test_orphan_audit_includes_null_ids_and_counts_duplicates(run):
    tables = {
        "pos_orders": [order("o"), order("bare"), order("bare"), order(None)],
        "order_checks": [check("c", "o"), check("lost", "O"), check(None, None)],
        "order_check_selections": [line("s", 1, check_id="c"), line("stray", 1, None)],
    }
    assert run("orphan_audit", "", **tables) == [
        ("check_without_order", None, 1),
        ("check_without_order", "lost", 1),
        ("check_without_selection", None, 1),
        ("check_without_selection", "lost", 1),
        ("order_without_check", None, 1),
        ("order_without_check", "bare", 2),
        ("selection_without_check", "stray", 1),
        ("selection_without_order", "stray", 1),
    ]


def test_excluded_orders_report_the_first_matching_reason(run):
    voided = {"void_date": "2024-09-03"}
    test_mode = {"created_in_test_mode": True}
    orders = [
        order("a", deleted=True, **voided),
        order("a", deleted=None, **voided, **test_mode),
    ]
    orders += [
        order("b", deleted=None, **test_mode),
        order(None, None, created_in_test_mode=None),
    ]
    orders += [order("c", "2024-10-01 06:59:59", voided=True)] * 2
    assert run("excluded_orders", "", pos_orders=orders) == [
        ("north", None, "unknown_flag", 1, 0, 0),
        ("north", SEPTEMBER, "deleted", 1, 1, 0),
        ("north", SEPTEMBER, "test", 1, 1, 0),
        ("north", SEPTEMBER, "valid", 2, 1, 2),
        ("north", SEPTEMBER, "voided", 1, 1, 0),
    ]


def test_field_drift_covers_all_readable_pages_and_distinguishes_case_and_type(run):
    pages = make_pages(
        1,
        [
            {
                "a": None,
                "A": "{}",
                "checks": [7, {"selections": [{"a": {"deeper": 1}}]}],
            },
            1,
        ],
    )
    pages += make_pages(
        1, [{"a": None}, {"a": 1.5}], attempt=2, extract_date="2025-11-05"
    )
    pages += make_pages(2, [{"unseen": 1}], status=500) + make_pages(
        3, '[{"unseen": 1}'
    )
    first_date = date(2025, 11, 3)
    last_date = date(2025, 11, 5)
    rosters = [make_response(1, [{"a": True, "jobReferences": [{"unseen": 1}]}])]
    assert run(
        "feed_field_drift", "", order_pages=pages, employee_responses=rosters
    ) == [
        ("check", "selections", "array", 1, first_date, first_date),
        ("employee", "a", "boolean", 1, first_date, first_date),
        ("employee", "jobReferences", "array", 1, first_date, first_date),
        ("order", "A", "string", 1, first_date, first_date),
        ("order", "a", "null", 2, first_date, last_date),
        ("order", "a", "number", 1, last_date, last_date),
        ("order", "checks", "array", 1, first_date, first_date),
        ("selection", "a", "object", 1, first_date, first_date),
    ]


def test_compaction_removes_only_exact_duplicates(run):
    created = {"created_date": "2024-10-01 00:00"}
    checks = (
        [check("c", "o", **created)] * 3
        + [check("c", "O", **created)]
        + [check(None, None)] * 2
    )
    assert run("compact_raw_tables", "", order_checks=checks) == [
        ("order_checks", None, 2, 1, 0),
        ("order_checks", OCTOBER, 4, 2, 1),
    ]


def test_check_line_reconciliation_uses_latest_versions(run):
    checks = [
        check("even", "o", amount=9),
        check("even", "o", amount=5, **LATER),
        check("null", "o"),
    ]
    checks += [check("short", "o", amount=5), check("void", "o", amount=5, voided=True)]
    lines = [line("1", 5, check_id="even")] * 2 + [line("2", 3, check_id="short")]
    lines += [
        line("3", 2, check_id="short"),
        line("3", 2, check_id="short", voided=True),
    ]
    tables = {"order_checks": checks, "order_check_selections": lines}
    assert run("check_line_reconciliation", "", **tables) == [
        ("null", "o", None, 0, 0, None),
        ("short", "o", 5, 1, 3, 2),
    ]


def test_revenue_reconciliation_reports_evenly_split_checks_and_duplicates(run):
    tables = {
        "pos_orders": [order("o")] * 2 + [order("undated", None)],
        "order_checks": [check("1", "o", 10)] * 2 + [check("2", "o", 10)],
        "order_check_selections": [line("s", 4, tax=1)] * 2
        + [line("t", 2, "undated", tax=0)],
    }
    assert run("ticket_revenue_reconciliation", "", **tables) == [
        ("north", None, 0, 0, 0, 2, 2, 0),
        ("north", MONDAY, 10, 20, 10, 20, 5, 15),
    ]


def test_payment_mix_uses_latest_version_of_each_order(run):
    def make_paid_order(guid, *payments, **extra_fields):
        return make_order_document(
            guid, checks=[{}, {"payments": [*payments, "junk"]}], **extra_fields
        )

    cash = {"type": "CASH", "amount": 1.005}
    newer = {"modifiedDate": "2025-11-04T00:00:00"}
    orders = [
        make_paid_order("a", cash, cash, {"type": 7, "amount": "3"}, **newer),
        make_paid_order("a", {"type": "OLD"}),
    ]
    orders += [
        make_paid_order("b", cash, {"amount": -1.01}),
        make_paid_order("c", cash),
        make_paid_order("c", cash, deleted=True),
    ]
    columns = "payment_type payment_count order_count paid_amount amount_share"
    assert run(
        "payment_mix",
        columns,
        order_pages=make_pages(1, [*orders, make_paid_order(None, cash)], []),
    ) == [
        (None, 2, 2, Decimal("-1.01"), -0.5),
        ("CASH", 3, 2, Decimal("3.03"), pytest.approx(1.5)),
    ]


def test_tip_reconciliation_matches_by_business_date_with_null_safe_keys(run):
    orders = [
        order("o", server_id="ann", business_date=MONDAY),
        order("p", server_id=""),
    ]
    amounts = {"amount": 7, "tax_amount": 1}
    checks = [check("1", "o", **amounts)] * 2 + [
        check("2", "o"),
        check("3", "p", 5, **amounts),
    ]
    checks += [
        check("4", "o", **amounts),
        check("4", "o", voided=True, **amounts, **LATER),
    ]
    entries = [
        make_time_entry("t", non_cash_tips=1, declared_cash_tips=4),
        make_time_entry("u", employee_id="bob"),
    ]
    entries.append(
        make_time_entry("v", employee_id=None, business_date=None, non_cash_tips=1)
    )
    tables = {"pos_orders": orders, "order_checks": checks, "time_entries": entries}
    assert run("tip_reconciliation", "", **tables) == [
        ("north", None, None, 1, 1, -3, 1, -4),
        ("north", MONDAY, "ann", 2, 1, 2, 5, -3),
        ("north", MONDAY, "bob", 0, 1, 0, 0, 0),
    ]


def test_staff_turnover_distinguishes_transfers_and_returning_employees(run):
    entries = [
        make_time_entry(None, business_date=f"2024-{month}-15")
        for month in ("08", "09", "11")
    ]
    entries += [
        make_time_entry(None, business_date=OCTOBER, **GRILL),
        make_time_entry(None, employee_id="bob"),
    ]
    rows = run(
        "staff_turnover",
        "",
        time_entries=[*entries, make_time_entry(None, employee_id="")],
    )
    assert len(rows) == 2 * 14
    assert [row for row in rows if any(row[2:])] == sort_rows(
        [
            ("north", SEPTEMBER, 2, 1, 0, 0, 0, 0.0),
            ("north", OCTOBER, 0, 0, 0, 2, 1, 1.0),
            ("north", date(2024, 11, 1), 1, 0, 1, 0, 0, None),
            ("north", date(2024, 12, 1), 0, 0, 0, 1, 0, 1.0),
            ("south", OCTOBER, 1, 1, 0, 0, 0, None),
            ("south", date(2024, 11, 1), 0, 0, 0, 1, 1, 1.0),
        ]
    )


def test_daily_stats_include_dates_and_businesses_excluded_from_summaries(run):
    early_date = date(2020, 1, 6)
    orders = [
        order(order_id, f"{early_date} 21:00", restaurant_name=None)
        for order_id in ("a", "b", None)
    ]
    orders += [
        order("a", f"{early_date} 21:00", restaurant_name=None),
        order("gone", deleted=None),
    ]
    tables = {
        "pos_orders": orders,
        "order_checks": [check("1", "a", -2), check("2", "a", 5)],
    }
    assert run("valid_orders", "ticket_id", **tables) == [
        (None,),
        ("a",),
        ("a",),
        ("b",),
    ]
    assert run("daily_ticket_stats", "", **tables) == [
        (early_date, "north", None, "1 A St", "RESTAURANT", 3, 4, 0, 1.5, 3, -2, 5)
    ]

    double_shift = make_time_entry(
        "t", business_date=early_date, out_date="2024-09-03 03:00"
    )
    entries = [
        double_shift,
        double_shift,
        make_time_entry("u", business_date=early_date, regular_hours="0.9999"),
    ]
    assert (
        len(
            run(
                "live_time_entries",
                "",
                time_entries=[*entries, make_time_entry("v", deleted=None)],
            )
        )
        == 3
    )
    columns = "shift_date total_hours total_wages total_shift_count"
    assert run("daily_labor_totals", columns, time_entries=entries) == [
        (early_date, Decimal("6.9999"), Decimal("69.999"), 2)
    ]


def test_resent_column_changes_counts_updates_to_null(run):
    checks = [
        check("a", "o"),
        check("a", "o", None),
        check("b", "o"),
        check("b", "O", 11),
    ]
    checks += [check("same", "o")] * 2 + [check(None, "x"), check(None, "y")]
    assert run("resent_column_changes", "", order_checks=checks) == [
        ("order_checks", "order_id", 1),
        ("order_checks", "total_amount", 2),
    ]


def test_unrostered_work_accepts_an_entry_without_a_job(run):
    rosters = [make_response(1, [{"guid": "ann", "jobReferences": [{"guid": "cook"}]}])]
    entries = [make_time_entry(str(job), job_id=job) for job in ("cook", "host", None)]
    entries += [
        make_time_entry("b", employee_id="bob", hourly_wage=None),
        make_time_entry("c", employee_id=""),
    ]
    assert run(
        "unrostered_work", "", time_entries=entries, employee_responses=rosters
    ) == [
        ("north", "ann", "host", "job_not_assigned", 1, 6, 60),
        ("north", "bob", None, "unknown_employee", 1, 6, 0),
    ]


def test_item_price_history_breaks_frequency_ties_by_higher_price(run):
    prices_by_day = {2: [3, 3, 9], 3: [3], 5: [3, 4, None]}
    orders = [order(str(day), f"2024-09-0{day} 19:00") for day in prices_by_day]
    lines = [
        line(f"{day}-{n}", 1, str(day), item_id="tea", receipt_line_price=price)
        for day, prices in prices_by_day.items()
        for n, price in enumerate(prices)
    ]
    assert run(
        "item_price_history", "", pos_orders=orders, order_check_selections=lines
    ) == [
        ("north", "tea", MONDAY, date(2024, 9, 5), 3, None),
        ("north", "tea", date(2024, 9, 5), None, 4, 1),
    ]


def test_sales_after_midnight_use_the_pos_business_date(run):
    orders = [
        order("a", business_date=MONDAY),
        order("b", "2024-09-03 07:00", business_date=MONDAY),
    ]
    tables = {
        "pos_orders": orders,
        "order_checks": [check("1", "a", 90), check("2", "b", 30)],
    }
    assert run(
        "till_day_labor_cost", "", time_entries=[make_time_entry("t")], **tables
    ) == [("north", MONDAY, 120, 30, 60, 0.5)]

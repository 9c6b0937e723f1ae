"""End-to-end CLI tests, from the landing zone to the served marts."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    LOCATION,
    make_time_entry,
    make_dataframe,
    make_order_document,
    make_pages,
    make_response,
    values,
    write_input_tables,
)
from tillhouse.cli import main
from tillhouse.feeds import ORDER_FEED, ORDERS, TIME_ENTRY_FEED
from tillhouse.plans.sql_marts import MARGIN_MARTS
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.daily_labor import LiveDailyLabor
from tillhouse.streaming.daily_sales import LiveDailySales
from tillhouse.streaming.open_orders import LiveOpenOrders
from tillhouse.streaming.tickets import LiveTickets


def test_lists_queries_and_saves_query_result(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "date_coverage" in capsys.readouterr().out
    main(
        [
            "query",
            "date_coverage",
            "--data",
            data_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_landed_orders_propagate_to_live_tables_summary_and_sql_mart(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path / "landing")
    input_dir = write_input_tables(tmp_path / "tables", locations=[LOCATION])
    common_args = (
        f"--data {input_dir} --from-landing {landing.root} --output {warehouse.root}"
    )
    daily_command = f"daily {common_args} --first-day 2025-11-03 --run-date 2025-11-03 --skip-finished"
    for batch_id in (1, 2):
        time_entry = {"guid": str(batch_id), "deleted": False, "businessDate": 20251103}
        time_entry |= {"regularHours": 1, "hourlyWage": 3}
        order_pages = make_pages(
            batch_id, [make_order_document(str(batch_id), 10 * batch_id)], []
        )
        landing.add(make_dataframe(spark, "order_pages", order_pages), ORDER_FEED)
        landing.add(
            make_dataframe(
                spark, "time_entry_responses", [make_response(batch_id, [time_entry])]
            ),
            TIME_ENTRY_FEED,
        )
        main(f"{daily_command} --update-summary --sql-marts {MARGIN_MARTS}".split())
        main(f"consolidate --output {warehouse.root}".split())
        main(f"live {common_args}".split())

    assert values(LiveDailySales(warehouse).read(), "total_amount") == [(30,)]
    assert values(LiveTickets(warehouse).read(), "total_amount") == [(10,), (20,)]
    assert values(LiveOpenOrders(warehouse).read(), "delivery_count") == [(1,), (1,)]
    assert values(LiveDailyLabor(warehouse).read(), "total_wages") == [(6,)]
    assert values(
        warehouse.audit("sales_summary_changes").read(), "new_total_amount"
    ) == [(30,)]
    current_week_df = spark.table("marts_brand.weekly_margin").filter("NOT week_ended")
    assert values(current_week_df, "margin") == [(24,)]
    assert "weekly_margin" in warehouse.marts(brand=True)


def test_live_tables_initialize_in_empty_warehouse(spark, warehouse, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing")
    landing.add(
        make_dataframe(
            spark, "order_pages", make_pages(1, [make_order_document("o", 10)])
        ),
        ORDER_FEED,
    )
    main(
        f"live --data {tmp_path} --from-landing {landing.root} --output {warehouse.root}".split()
    )
    assert values(LiveDailySales(warehouse).read(), "total_amount") == [(10,)]


def test_primary_key_violation_exits_with_error_and_saves_report(
    spark, warehouse, tmp_path
):
    input_dir = write_input_tables(
        tmp_path / "tables", time_entries=[make_time_entry(None)]
    )
    common_args = f"--data {input_dir} --output {warehouse.root} --run-date 2024-09-02"
    main(f"refresh {common_args}".split())
    with pytest.raises(SystemExit, match="null or repeated keys"):
        main(f"report primary_key_check {common_args}".split())
    assert warehouse.audit("mart_key_violations").read().count() == 1
    main(f"report ticket_segments {common_args}".split())
    assert warehouse.audit("segment_profiles").exists()

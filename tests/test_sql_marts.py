"""Tests for marts defined in user-supplied SQL files."""

from __future__ import annotations

from datetime import date
from graphlib import CycleError

import pytest

from tests.support import check, order, values, write_input_tables
from tillhouse.marts.publish import MartPublisher
from tillhouse.plans.sql_marts import run_sql_marts
from tillhouse.sources.tables import TableFolder
from tillhouse.sql_files import SqlFile


@pytest.fixture
def stored(spark, tmp_path):
    tables = {"pos_orders": [order("o")], "order_checks": [check("c", "o", 12)]}
    return TableFolder(spark, write_input_tables(tmp_path / "tables", **tables))


def test_marts_run_in_dependency_order_and_are_overwritten(stored, warehouse, tmp_path):
    (tmp_path / "doubled.sql").write_text(
        "-- depends_on: today, pos_orders\n"
        "SELECT 2 * sales AS sales, (SELECT count(*) FROM pos_orders) AS orders FROM today;\n"
    )
    (tmp_path / "today.sql").write_text(
        "-- depends_on: tickets_summarized\n"
        "SELECT total_ticket_amount AS sales FROM tickets_summarized\n"
        "WHERE business_date = :run_date"
    )
    for day, expected in ((2, 24), (3, 0)):
        publisher = MartPublisher(stored, warehouse, date(2024, 9, day))
        run_sql_marts(publisher, SqlFile.read_all(tmp_path))
        assert values(warehouse.mart("doubled").read()) == [(expected, 1)]
    assert not warehouse.mart("staff_time_entry").exists()


@pytest.mark.parametrize(
    ("name", "depends_on", "error"),
    [
        ("mine", "mine", CycleError),
        ("mine", "unknown", ValueError),
        ("tickets", "pos_orders", ValueError),
    ],
)
def test_invalid_definitions_fail_before_any_write(
    stored, warehouse, name, depends_on, error
):
    mart = SqlFile(name, "SELECT 1", ("ticket_items", depends_on))
    with pytest.raises(error):
        run_sql_marts(MartPublisher(stored, warehouse, date(2024, 9, 2)), [mart])
    assert warehouse.tables() == []

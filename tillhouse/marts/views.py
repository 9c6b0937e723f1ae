"""Mart access for reports: computed on the fly or read from the latest published version."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import labor, sales
from tillhouse.rules import DEFAULT_RULES, RUN_DATE, Rules
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import TableFolder, Tables


@dataclass(frozen=True)
class Marts:
    """Exposes the raw `tables` and the marts derived from them as unmaterialized DataFrames."""

    tables: Tables
    run_date: date = RUN_DATE
    rules: Rules = DEFAULT_RULES

    def audit(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write `df` to an audit table in a scratch warehouse and read it back."""
        return Warehouse.scratch(df.sparkSession).audit(table_name).replace(df).read()

    def tickets(self) -> DataFrame:
        """Return the `tickets` mart."""
        return sales.tickets(
            self.tables["pos_orders"], self.tables["order_checks"], self.rules
        )

    def current_lines(self, *extra_columns: str) -> DataFrame:
        """Return the `current_ticket_items` mart, plus `extra_columns` from the selections."""
        selections_df = self.tables["order_check_selections"]
        orders_df = self.tables["pos_orders"]
        return sales.current_ticket_items(
            selections_df, orders_df, self.rules, extra_columns
        )

    def entries(self) -> DataFrame:
        """Return the `staff_time_entry` mart without the holiday flag."""
        return labor.get_distinct_entries(self.tables["time_entries"], self.rules)

    def sales_series(self) -> DataFrame:
        """Return the `tickets_summarized` mart without the holiday flag."""
        return sales.sales_series(self.tickets(), self.run_date, self.rules)

    def labor_series(self) -> DataFrame:
        """Return the `staff_shift_summarized` mart without the holiday flag."""
        return labor.labor_series(self.entries(), self.run_date, self.rules)


@dataclass(frozen=True)
class PublishedMarts(Marts):
    """Reads the marts published by the daily run, so reports avoid reprocessing the history."""

    warehouse: Warehouse = field(kw_only=True)

    def _read(self, mart_name: str) -> DataFrame:
        return self.warehouse.mart(mart_name).read().drop("is_holiday")

    def audit(self, table_name: str, df: DataFrame) -> DataFrame:
        return self.warehouse.audit(table_name).replace(df).read()

    def tickets(self) -> DataFrame:
        return self._read("tickets")

    def entries(self) -> DataFrame:
        return self._read("staff_time_entry")

    def sales_series(self) -> DataFrame:
        return self._read("tickets_summarized")

    def labor_series(self) -> DataFrame:
        return self._read("staff_shift_summarized")


# Input to an audit, report or model: the path to a directory of tables, or a `Marts` instance.
Source = str | Marts


def open_marts(spark: SparkSession, source: Source) -> Marts:
    """Return a `Marts` unchanged, or build one from a path with the default run date and rules."""
    return source if isinstance(source, Marts) else Marts(TableFolder(spark, source))

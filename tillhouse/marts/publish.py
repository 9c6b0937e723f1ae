"""Full refresh of the published marts and their brand copies."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.feeds import RAW_TABLES
from tillhouse.functions.business import belongs_to_brand
from tillhouse.marts import labor, sales
from tillhouse.operators.keys import KeyViolation, find_key_violations
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.table import Version
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import Tables

log = logging.getLogger(__name__)

MART_INPUTS = ("us_holidays", *(spec.table for spec in RAW_TABLES))
TICKET_ITEMS_VIEW = "vw_ticket_items"


def _publish(staged_version: Version) -> DataFrame:
    staged_version.commit()
    log.info(
        "published %d rows to %s",
        staged_version.rows_written,
        staged_version.table.path,
    )
    return staged_version.read()


@dataclass(frozen=True)
class MartPublisher:
    """Rebuilds marts from the raw `tables`. Each method overwrites one mart and reads it back.

    With `strict`, a null or duplicate time entry id fails the job and leaves the existing labor
    mart unchanged. Otherwise, violations are reported and the rows are still published.
    """

    tables: Tables
    warehouse: Warehouse
    run_date: date
    rules: Rules = DEFAULT_RULES
    strict: bool = False

    def _replace(self, mart_name: str, df: DataFrame) -> DataFrame:
        return _publish(self.warehouse.mart(mart_name).draft(df))

    def tickets(self) -> DataFrame:
        """Publish valid orders with their check amounts."""
        df = sales.tickets(
            self.tables["pos_orders"], self.tables["order_checks"], self.rules
        )
        return self._replace("tickets", df)

    def ticket_items(self) -> DataFrame:
        """Publish the line items of valid orders and register their query as a temp view."""
        selections_df = self.tables["order_check_selections"]
        orders_df = self.tables["pos_orders"]
        df = sales.ticket_items(selections_df, orders_df, self.rules)
        df.createOrReplaceTempView(TICKET_ITEMS_VIEW)
        return self._replace("ticket_items", df)

    def current_ticket_items(self) -> DataFrame:
        """Publish the latest version of each line item."""
        selections_df = self.tables["order_check_selections"]
        orders_df = self.tables["pos_orders"]
        df = sales.current_ticket_items(selections_df, orders_df, self.rules)
        return self._replace("current_ticket_items", df)

    def staff_time_entry(self) -> DataFrame:
        """Publish non-deleted time entries, validating the key on staged files before commit."""
        entries_df = self.tables["time_entries"]
        holidays_df = self.tables["us_holidays"]
        df = labor.staff_time_entry(entries_df, holidays_df, self.rules)
        staged_version = self.warehouse.mart("staff_time_entry").draft(df)

        audit_table = self.warehouse.audit("staff_time_entry_key_violations")
        num_violations = audit_table.replace(
            find_key_violations(staged_version.read(), "staff_time_entry_id")
        ).rows_written
        if num_violations:
            message = f"{num_violations} staff_time_entry_id values are null or repeated; see {audit_table.path}"
            if self.strict:
                raise KeyViolation(message)
            log.warning(message)
        return _publish(staged_version)

    def tickets_summarized(self) -> DataFrame:
        """Publish daily sales, aggregated from the published `tickets` mart."""
        tickets_df = self.warehouse.mart("tickets").read()
        holidays_df = self.tables["us_holidays"]
        df = sales.tickets_summarized(
            tickets_df, holidays_df, self.run_date, self.rules
        )
        return self._replace("tickets_summarized", df)

    def staff_shift_summarized(self) -> DataFrame:
        """Publish daily labor from the `staff_time_entry` mart and return it sorted by date."""
        entries_df = self.warehouse.mart("staff_time_entry").read()
        holidays_df = self.tables["us_holidays"]
        df = labor.staff_shift_summarized(
            entries_df, holidays_df, self.run_date, self.rules
        )
        return self._replace("staff_shift_summarized", df).orderBy("shift_date")

    def brand_copy(self, mart_name: str) -> DataFrame:
        """Filter a published mart to the brand's rows and publish them to the brand's directory."""
        df = (
            self.warehouse.mart(mart_name)
            .read()
            .filter(belongs_to_brand("business_name", self.rules))
        )
        return _publish(self.warehouse.brand_mart(mart_name).draft(df))

"""Maintain the ticket mart and its brand-filtered copy from separate order and check streams.

A check may arrive arbitrarily long before or after its order, so state can never be evicted. A
stream-stream join would keep the full history in state, skew a hot order key onto one task, and
be unable to retract the row emitted for an order whose check had not yet arrived. Instead, rows
are buffered in an inbox table partitioned by period, and streaming state tracks only which
partitions contain each order. Each micro-batch scans those partitions once for its orders'
existing rows and rebuilds only those orders using the batch logic. It then appends the new rows
and retracts the previous rows of orders that have since been matched to a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.business import belongs_to_brand
from tillhouse.functions.clock import local_time, period_start
from tillhouse.marts import sales
from tillhouse.operators.joins import semi_join, union_all
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.session import run_concurrently
from tillhouse.sinks.changes import CHANGE_COLUMN, append_changes, net_changes
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sinks.table import Table, distinct_days
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

COLUMNS = """ticket_id string, business_id string, business_name string, business_address string,
    business_type string, order_type string, approval_status string, employee_server_id string,
    number_of_guests int, amount decimal(12, 2), tax_amount decimal(12, 2),
    total_amount decimal(12, 2), opened_date timestamp_ntz, paid_date timestamp_ntz,
    closed_date timestamp_ntz"""


def _net_tickets(table: Table) -> DataFrame:
    """Return current tickets. Only rows without amounts get retracted, so only they are netted."""
    changes = table.read_or_empty(f"{COLUMNS}, {CHANGE_COLUMN} int").drop("period")
    has_amounts = coalesce(*sales.CHECK_AMOUNTS).isNotNull()
    return (
        changes.filter(has_amounts)
        .unionByName(net_changes(changes.filter(~has_amounts)))
        .drop(CHANGE_COLUMN)
    )


def _with_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn("kind", lit(kind))


class LiveTickets:
    """Maintains the ticket tables, partitioned by `period`, which must not change between runs."""

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, period: str = "week"
    ):
        self.warehouse = warehouse
        self.rules = rules
        self.period = period
        self._inbox = warehouse.control("ticket_inbox", "period")
        self._tickets = warehouse.live("tickets", "period")
        self._brand_tickets = warehouse.brand_live("tickets", "period")

    def read(self) -> DataFrame:
        """Return the current tickets."""
        return _net_tickets(self._tickets)

    def read_brand(self) -> DataFrame:
        """Return the current tickets for the brand."""
        return _net_tickets(self._brand_tickets)

    def start(
        self, orders: DataFrame, checks: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw order and check rows."""
        headers = sales.build_ticket_headers(orders, self.rules).select(
            "ticket_id",
            period_start("opened_date", self.period).alias("period"),
            struct("*").alias("header"),
        )
        amounts = checks.filter("order_id IS NOT NULL").select(
            col("order_id").alias("ticket_id"),
            period_start(local_time("opened_date", self.rules), self.period).alias(
                "period"
            ),
            struct(*sales.CHECK_AMOUNTS).alias("amounts"),
        )
        # Each kind is staged in separate files, so filtering on `kind` skips the other files.
        records = union_all(
            [_with_kind(headers, "header"), _with_kind(amounts, "amounts")]
        )
        # Orders with a NULL ID are unrelated, so they are grouped separately per period.
        partition_index = (
            records.groupBy("ticket_id", expr("if(ticket_id IS NULL, period, NULL)"))
            .agg(collect_set(struct("period")).alias("periods"))
            .selectExpr("ticket_id", "inline(periods)")
        )
        updates = union_all([records, _with_kind(partition_index, "whereabouts")])
        return start_stream(updates, self.warehouse, "tickets", self._merge, every)

    def _merge(self, batch_df: DataFrame, token: str) -> None:
        new_df = batch_df.filter("kind != 'whereabouts'").drop("kind")
        partition_index = batch_df.filter("kind = 'whereabouts'")
        periods = distinct_days(partition_index, "period")
        ids = partition_index.select("ticket_id")
        # A replayed micro-batch also reads back its own rows here. The rebuild deduplicates them.
        existing_df = semi_join(
            self._inbox.read_or_empty(new_df.schema.toDDL(), periods), ids
        )

        spark = self.warehouse.spark
        with scratch_folder(spark) as scratch:
            if self._inbox.exists():
                existing_df = materialize(existing_df, scratch)
            self._inbox.append(new_df, token)
            tickets = materialize(self._rebuild(batch_df, existing_df), scratch)
            brand_tickets = tickets.filter(
                belongs_to_brand("business_name", self.rules)
            )
            run_concurrently(
                spark,
                [
                    lambda: append_changes(self._tickets, tickets, ids, periods, token),
                    lambda: append_changes(
                        self._brand_tickets, brand_tickets, ids, periods, token
                    ),
                ],
            )

    def _rebuild(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Rebuild tickets for a micro-batch's orders from their new and existing rows."""

        def get_records(kind: str) -> DataFrame:
            new_df = batch_df.filter(col("kind") == kind)
            return union_all([new_df, existing_df.filter(isnotnull(kind))])

        return sales.assemble_tickets(
            get_records("header").select("header.*"),
            get_records("amounts").select("ticket_id", "amounts.*"),
        ).withColumn("period", period_start("opened_date", self.period))

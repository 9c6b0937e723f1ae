"""Orders that were opened and never closed, voided or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.business import is_true
from tillhouse.functions.clock import local_time, period_start
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

COLUMNS = """order_id string, business_id string, opened_date timestamp_ntz,
    last_modified timestamp_ntz, delivery_count bigint"""


class LiveOpenOrders:
    """Maintains a table of open orders.

    Settled orders are deleted from the table but retained in streaming state, so a late-arriving
    open version does not reopen them.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        self.warehouse = warehouse
        self.rules = rules
        self._open = warehouse.live("open_orders", "opened_month")

    def read(self) -> DataFrame:
        """Return the orders that are currently open."""
        return self._open.read_or_empty(COLUMNS).drop("opened_month")

    def start(self, orders: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw order rows."""
        is_settled = (
            col("closed_date").isNotNull()
            | col("void_date").isNotNull()
            | is_true("deleted")
            | is_true("created_in_test_mode")
        )
        keyed_df = orders.filter("order_id IS NOT NULL")
        updates = keyed_df.groupBy(
            "order_id", expr("restaurant_external_id AS business_id")
        ).agg(
            F.min(local_time("opened_date", self.rules)).alias("opened_date"),
            F.max(local_time("modified_date", self.rules)).alias("last_modified"),
            count("*").alias("delivery_count"),
            bool_or(is_settled).alias("settled"),
        )
        return start_stream(updates, self.warehouse, "open_orders", self._merge, every)

    def _merge(self, batch_df: DataFrame, _token: str) -> None:
        open_orders = batch_df.filter("NOT settled").drop("settled")
        self._open.upsert(
            open_orders.withColumn(
                "opened_month", period_start("opened_date", "month")
            ),
            batch_df.select("order_id", "business_id"),
        )

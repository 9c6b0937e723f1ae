"""Live daily sales from order pages, updated as orders are edited, voided or deleted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import CHECKS, ORDER_FEED, ORDERS
from tillhouse.functions.business import is_valid_order
from tillhouse.functions.clock import local_time, period_start
from tillhouse.functions.measures import total
from tillhouse.operators.joins import union_all
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import MONEY_SUM
from tillhouse.sinks.changes import CHANGE_COLUMN, append_changes
from tillhouse.sinks.table import distinct_days
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.responses import spread, typed_reader
from tillhouse.streaming.runner import start_stream

COLUMNS = """location_id string, business_date date, order_count bigint, check_count bigint,
    total_amount decimal(22, 2)"""

_DAY_KEY = ("location_id", "business_date")


def _aggregate_daily_totals(changes: DataFrame) -> DataFrame:
    weight = col(CHANGE_COLUMN)
    return changes.groupBy(*_DAY_KEY).agg(
        F.sum(weight * col("order_count")).alias("order_count"),
        F.sum(weight * col("check_count")).alias("check_count"),
        total(weight * col("total_amount")).alias("total_amount"),
    )


def _extract_order_versions(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per accepted order document. `business_date` is NULL for invalid orders."""
    money_type = MONEY_SUM.simpleString()
    total_amount_sql = f"""aggregate({CHECKS.table}.total_amount, cast(0 AS {money_type}),
        (so_far, amount) -> cast(so_far + coalesce(amount, 0) AS {money_type}))"""
    documents = typed_reader(ORDER_FEED, [ORDERS, CHECKS]).documents(spread(pages))
    versions = documents.selectExpr(
        f"inline(if(reason IS NULL, {ORDERS.table}, NULL))",
        "fetched_at",
        "response_id",
        "position",
        "location_id",
        f"array_size({CHECKS.table}) AS check_count",
        f"{total_amount_sql} AS total_amount",
    )
    business_date = when(
        is_valid_order(), local_time("opened_date", rules).cast("date")
    )
    return versions.filter("order_id IS NOT NULL").withColumn(
        "business_date", business_date
    )


class LiveDailySales:
    """Maintains daily order, check and sales totals per location from each order's latest version.

    Streaming state holds the latest version and every business date on which any version of the
    order was valid. Each micro-batch looks up the superseded versions in those date partitions,
    appends the deltas to the `counted_orders` changelog, and applies them to the daily totals.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        self.warehouse = warehouse
        self.rules = rules
        self._orders = warehouse.control("counted_orders", "business_date")
        self._daily = warehouse.live("daily_sales", "month")

    def read(self) -> DataFrame:
        """Return the current daily sales totals."""
        return self._daily.read_or_empty(COLUMNS).drop("month")

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over all readable order pages, regardless of their batch."""
        latest_sql = """max(struct(modified_date, fetched_at, response_id, position,
            location_id, business_date, check_count, total_amount))"""
        updates = (
            _extract_order_versions(pages, self.rules)
            .groupBy("order_id")
            .agg(
                expr(latest_sql).alias("newest"),
                collect_set("business_date").alias("days"),
            )
        )
        return start_stream(updates, self.warehouse, "daily_sales", self._merge, every)

    def _merge(self, batch_df: DataFrame, token: str) -> None:
        days = distinct_days(batch_df.selectExpr("explode(days) AS day"), "day")
        valid_orders = batch_df.select("order_id", "newest.*").filter(
            "business_date IS NOT NULL"
        )
        orders = valid_orders.select(
            "order_id", *_DAY_KEY, "check_count", "total_amount"
        )
        changes = append_changes(
            self._orders, orders, batch_df.select("order_id"), days, token
        )
        if self._daily.ends_with(token):
            return
        months = {date.fromisoformat(day).replace(day=1) for day in days}
        existing = self._daily.read_or_empty(COLUMNS, months).withColumn(
            CHANGE_COLUMN, lit(1)
        )
        totals = _aggregate_daily_totals(
            union_all([existing, changes.withColumn("order_count", lit(1))])
        )
        totals_with_month = totals.withColumn(
            "month", period_start("business_date", "month")
        )
        self._daily.draft(
            totals_with_month.filter("order_count > 0"), months, token
        ).commit()

"""Rebuild the five marts and their five brand copies."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.measures import total
from tillhouse.marts.publish import TICKET_ITEMS_VIEW, MartPublisher
from tillhouse.operators.joins import union_all
from tillhouse.plans.serve import create_ticket_items_view
from tillhouse.schemas import WAGE_SUM
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.working import WorkingTables

# Maps each mart to the column summed for its control total.
MARTS = {
    "tickets": "total_amount",
    "ticket_items": "item_total_amount",
    "staff_time_entry": "total_wages",
    "tickets_summarized": "total_ticket_amount",
    "staff_shift_summarized": "total_wages",
}


def refresh_marts(
    publisher: MartPublisher,
    update_items: Callable[[], None] | None = None,
    update_summary: Callable[[], None] | None = None,
) -> None:
    """Overwrite all ten tables. Rerunning after an interruption completes the refresh.

    The sales, item and labor marts are independent, so they are built concurrently. Each detail
    mart is written once and read back for its summary and brand copy. If given, `update_items`
    replaces the rebuild of the two line-item tables, and `update_summary` that of the sales summary.
    """

    def publish_sales() -> None:
        publisher.tickets()
        (update_summary or publisher.tickets_summarized)()
        publisher.brand_copy("tickets")
        publisher.brand_copy("tickets_summarized")

    def publish_items() -> None:
        publisher.ticket_items()
        publisher.brand_copy("ticket_items")

    def publish_labor() -> None:
        publisher.staff_time_entry()
        publisher.staff_shift_summarized()
        publisher.brand_copy("staff_time_entry")
        publisher.brand_copy("staff_shift_summarized")

    warehouse = publisher.warehouse
    tables = publisher.tables
    run_concurrently(
        warehouse.spark, [publish_sales, update_items or publish_items, publish_labor]
    )
    history = tables.stored if isinstance(tables, WorkingTables) else tables
    if warehouse.namespace and isinstance(history, TableFolder):
        create_ticket_items_view(history, warehouse, publisher.rules)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, business count and control total of each of the ten published tables."""
    scopes = {"all": warehouse.mart, "brand": warehouse.brand_mart}
    return _aggregate_totals(
        {
            (s, mart): get_table(mart).read()
            for s, get_table in scopes.items()
            for mart in MARTS
        }
    )


def compute_served_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return control totals for the catalog views read by `spark`, including the line-item view."""
    scopes = {"all": warehouse.namespace, "brand": warehouse.brand_namespace}
    views = [
        *((scope, mart) for scope in scopes for mart in MARTS),
        ("all", TICKET_ITEMS_VIEW),
    ]
    return _aggregate_totals(
        {(s, view): spark.table(scopes[s].full_name(view)) for s, view in views}
    )


def _aggregate_totals(marts: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    measures = MARTS | {TICKET_ITEMS_VIEW: MARTS["ticket_items"]}

    def select_amounts(scope: str, mart: str, df: DataFrame) -> DataFrame:
        amount = col(measures[mart]).cast(WAGE_SUM).alias("amount")
        df = df.select("business_id", amount, lit(True).alias("is_row"))
        # Add a placeholder row so that empty tables still appear in the report.
        padded = union_all([df, df.sparkSession.range(1, numPartitions=1)])
        return padded.withColumns({"scope": lit(scope), "mart": lit(mart)})

    amount_dfs = [select_amounts(*key, df) for key, df in marts.items()]
    return (
        union_all(amount_dfs)
        .groupBy("scope", "mart")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("business_id").alias("business_count"),
            total("amount", WAGE_SUM).alias("control_total"),
        )
    )

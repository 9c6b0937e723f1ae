"""Revenue reconciliation between checks, their line items and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.business import BUSINESS_KEY, is_true
from tillhouse.functions.measures import coalesce_zero, total
from tillhouse.marts import sales
from tillhouse.operators.joins import copartition, union_all
from tillhouse.operators.versions import get_latest_versions
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import LONG, MONEY_SUM


def reconcile_checks_with_lines(checks: DataFrame, selections: DataFrame) -> DataFrame:
    """Find active checks whose amount is null or differs from the sum of their non-voided lines."""
    latest_checks = get_latest_versions(
        checks, "check_id", ["voided", "deleted", "amount", "order_id"]
    )
    line_totals = (
        get_latest_versions(selections, "selection_id", ["voided", "price", "check_id"])
        .filter(~is_true("voided"))
        .groupBy("check_id")
        .agg(count("*").alias("line_count"), F.sum("price").alias("line_amount"))
    )
    return (
        latest_checks.filter(~is_true("voided") & ~is_true("deleted"))
        .join(line_totals, "check_id", "left")
        .select(
            "check_id",
            "order_id",
            "amount",
            coalesce_zero("line_count", LONG).alias("line_count"),
            coalesce_zero("line_amount").alias("line_amount"),
        )
        .withColumn("difference", (col("amount") - col("line_amount")).cast(MONEY_SUM))
        .filter("NOT difference <=> 0")
    )


def _count_order_versions(headers: DataFrame) -> DataFrame:
    """Count deliveries, and distinct versions in each of the two marts, per order and day."""
    ticket_versions = headers.groupBy(*headers.columns).count()
    item_versions = ticket_versions.groupBy(
        "ticket_id", *BUSINESS_KEY, *sales.TICKET_TIMES
    ).agg(F.sum("count").alias("deliveries"), count("*").alias("ticket_versions"))
    business_date = col("opened_date").cast("date").alias("business_date")
    return item_versions.groupBy("ticket_id", "business_id", business_date).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("ticket_versions").alias("ticket_versions"),
        count("*").alias("item_versions"),
    )


def _sum_all_and_distinct(df: DataFrame, amount_column: str, prefix: str) -> DataFrame:
    row_counts = df.groupBy(*df.columns).count()
    return row_counts.groupBy("ticket_id").agg(
        total(col(amount_column) * col("count")).alias(f"{prefix}_all"),
        total(amount_column).alias(f"{prefix}_distinct"),
    )


def reconcile_mart_revenue(
    orders: DataFrame,
    checks: DataFrame,
    selections: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile revenue in the ticket and ticket item marts per business and day.

    Tickets understate revenue when evenly split checks are deduplicated, and ticket items overstate
    it when records are replayed.

    Both marts join every version of an order to all of its child rows. Each order's total is
    therefore a count times a sum, and can be computed without building either mart.
    """
    all_headers = sales.build_ticket_headers(orders, rules)
    all_checks = checks.selectExpr(
        "order_id AS ticket_id", "check_id", *sales.CHECK_AMOUNTS
    )
    inputs = (all_headers, all_checks, sales.select_item_lines(selections))
    headers, ticket_checks, items = copartition(
        ["ticket_id"], *[df.dropna(subset="ticket_id") for df in inputs]
    )

    deduplicated_checks = ticket_checks.distinct().drop("check_id")
    check_totals = _sum_all_and_distinct(deduplicated_checks, "total_amount", "checks")
    line_totals = _sum_all_and_distinct(items, "item_total_amount", "lines")
    order_totals = (
        _count_order_versions(headers)
        .join(check_totals, "ticket_id", "left")
        .join(line_totals, "ticket_id", "left")
    )
    # Orders with a null ID contribute no amounts, but their dates still appear in the output.
    null_key_orders = all_headers.filter("ticket_id IS NULL").selectExpr(
        "business_id", "date(opened_date) AS business_date"
    )
    measures = {
        "ticket_total": "ticket_versions * checks_distinct",
        "check_total": "ticket_versions * checks_all",
        "collapsed_amount": "ticket_versions * (checks_all - checks_distinct)",
        "item_total": "deliveries * lines_all",
        "distinct_item_total": "item_versions * lines_distinct",
        "repeated_amount": "deliveries * lines_all - item_versions * lines_distinct",
    }
    return (
        union_all([order_totals, null_key_orders])
        .groupBy("business_id", "business_date")
        .agg(*[total(expr(sql)).alias(name) for name, sql in measures.items()])
    )

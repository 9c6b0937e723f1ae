"""Payment mix, built from each check's nested payments, which the flattened check table omits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, max_by, struct, when

from tillhouse.feeds import ORDER_FEED, ORDERS
from tillhouse.functions import json_values as J
from tillhouse.functions.business import is_valid_order
from tillhouse.functions.clock import local_time
from tillhouse.functions.measures import safe_divide, total
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import MONEY
from tillhouse.sources.responses import scan, spread, typed_reader


def _order_payments(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return each order's latest version with `payments`; invalid orders get a NULL `business_date`."""
    checks = J.get_field(
        "document", "checks", "array<struct<payments: array<variant>>>"
    )
    raw_payments = f"filter(flatten(array_compact({checks}.payments)), paid -> {J.is_object('paid')})"
    payment_struct = f"""struct({J.get_string(J.get_field("paid", "type"))} AS payment_type,
        {J.cast_scalar(J.get_field("paid", "amount"), MONEY)} AS amount)"""
    reader = typed_reader(ORDER_FEED, [ORDERS]).adding(
        "payments", expr(f"transform({raw_payments}, paid -> {payment_struct})")
    )
    tiebreakers = ["fetched_at", "response_id", "position"]
    versions = (
        scan(spread(pages), reader)
        .documents.filter("reason IS NULL")
        .selectExpr(f"inline({ORDERS.table})", *tiebreakers, "location_id", "payments")
        .filter("order_id IS NOT NULL")
    )
    business_date = when(
        is_valid_order(), local_time("opened_date", rules).cast("date")
    )
    order_struct = struct(
        "location_id", business_date.alias("business_date"), "payments"
    )
    latest = max_by(order_struct, struct("modified_date", *tiebreakers)).alias("newest")
    return versions.groupBy("order_id").agg(latest).select("newest.*")


def payment_types(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate payments, orders, amount and share of the daily total by location, day and type."""
    # Count an order only on its first payment of each type to avoid shuffling order ids.
    types = "transform(payments, paid -> array(paid.payment_type))"
    flagged_payments = """transform(payments, (paid, index) -> struct(paid.payment_type, paid.amount,
        array_position(types, array(paid.payment_type)) = index + 1 AS is_first))"""
    totals_by_type = (
        _order_payments(pages, rules)
        .filter("business_date IS NOT NULL")
        .selectExpr(
            "location_id",
            "business_date",
            f"inline({J.let('types', types, flagged_payments)})",
        )
        .groupBy("location_id", "business_date", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_if("is_first").alias("order_count"),
            total("amount").alias("paid_amount"),
        )
    )
    day_total = F.sum("paid_amount").over(
        Window.partitionBy("location_id", "business_date")
    )
    return totals_by_type.withColumn(
        "amount_share", safe_divide("paid_amount", day_total)
    )

"""Reconciliation of tips on guest checks with tips recorded on servers' time entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.business import is_true, is_valid_order
from tillhouse.functions.measures import coalesce_zero, total
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.versions import get_latest_versions


def reconcile_tips_with_entries(
    orders: DataFrame, checks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare check tips with recorded tips per location, business date and employee.

    Uses the latest version of each record. A check's tip is its total minus its amount and tax,
    and is attributed to the order's server.
    """
    key_exprs = ["restaurant_external_id AS business_id", "business_date"]
    valid_orders = get_latest_versions(orders, "order_id").filter(is_valid_order())
    active_checks = get_latest_versions(checks, "check_id").filter(
        ~is_true("voided") & ~is_true("deleted")
    )
    check_tips = lookup(
        active_checks.selectExpr(
            "order_id", "1 AS is_check", "total_amount - amount - tax_amount AS tip"
        ),
        valid_orders.selectExpr("order_id", *key_exprs, "server_id AS employee_id"),
        ["order_id"],
    )
    recorded_tips = (
        get_latest_versions(entries, "time_entry_id")
        .filter("NOT deleted")
        .selectExpr(
            *key_exprs,
            "employee_id",
            "zeroifnull(non_cash_tips) + zeroifnull(declared_cash_tips) AS noted",
        )
    )
    return (
        union_all([check_tips, recorded_tips])
        .groupBy(
            "business_id",
            "business_date",
            expr("nullif(employee_id, '') AS employee_id"),
        )
        .agg(
            count("is_check").alias("check_count"),
            count("noted").alias("entry_count"),
            total("tip").alias("check_tips"),
            total("noted").alias("recorded_tips"),
        )
        .withColumn(
            "difference", coalesce_zero(col("check_tips") - col("recorded_tips"))
        )
    )

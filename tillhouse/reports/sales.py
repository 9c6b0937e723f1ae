"""Sales reports built on the ticket mart and the raw orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.business import daypart
from tillhouse.functions.clock import period_start
from tillhouse.functions.measures import safe_divide, total
from tillhouse.marts.sales import CHECK_AMOUNTS, build_ticket_headers
from tillhouse.rules import DEFAULT_RULES, Rules

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def rollup(tickets: DataFrame) -> DataFrame:
    """Roll up ticket counts, order counts and amounts by business type, business and month.

    To avoid expanding tickets for every rollup level, a window over each order's few aggregated
    rows flags its first row in each group. Distinct order counts are then sums of those flags.
    """
    levels = ["business_type", "business_id", "month"]
    order_window = Window.partitionBy("ticket_id").orderBy(*levels)

    def is_first_in_group(depth: int) -> Column:
        group = struct(lit(0), *levels[:depth])
        return col("ticket_id").isNotNull() & ~group.eqNullSafe(
            lag(group).over(order_window)
        )

    sums = [F.sum(name).alias(name) for name in CHECK_AMOUNTS]
    flags = {
        f"orders_{depth}": is_first_in_group(depth) for depth in range(len(levels) + 1)
    }
    monthly_df = (
        tickets.withColumn("month", period_start("opened_date", "month"))
        .groupBy("ticket_id", *levels)
        .agg(count("ticket_id").alias("tickets"), *sums)
        .withColumns(flags)
        .groupBy(*levels)
        .agg(
            F.sum("tickets").alias("tickets"),
            *sums,
            *[count_if(n).alias(n) for n in flags],
        )
    )
    order_count_cases = (
        "0, sum(orders_3), 1, sum(orders_2), 3, sum(orders_1), sum(orders_0)"
    )
    totals_df = monthly_df.rollup(*levels).agg(
        expr(
            "decode(grouping_id(), 0, 'month', 1, 'business', 3, 'type', 'total') AS level"
        ),
        F.sum("tickets").alias("ticket_count"),
        expr(f"decode(grouping_id(), {order_count_cases}) AS order_count"),
        *[total(name).alias(name) for name in CHECK_AMOUNTS],
    )
    return totals_df.selectExpr("level", "* EXCEPT (level)")


def channel_mix(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each location's monthly ticket count, sales and sales share by channel and daypart."""
    mix_df = (
        tickets.filter("opened_date IS NOT NULL")
        .groupBy(
            "business_id",
            period_start("opened_date", "month").alias("month"),
            expr("coalesce(nullif(lower(trim(order_type)), ''), 'unknown') AS channel"),
            daypart("opened_date", rules).alias("daypart"),
        )
        .agg(
            count("ticket_id").alias("ticket_count"),
            total("total_amount").alias("total_amount"),
        )
    )
    month_total = F.sum("total_amount").over(Window.partitionBy("business_id", "month"))
    return mix_df.withColumn("sales_share", safe_divide("total_amount", month_total))


def amount_percentiles(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the approximate p50, p90 and p99 of ticket totals per location and daypart."""
    return (
        tickets.filter("total_amount IS NOT NULL")
        .groupBy("business_id", daypart("opened_date", rules).alias("daypart"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                "total_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def distinct_order_estimates(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct valid orders and servers per location and month, with all subtotals.

    HyperLogLog sketches are built once at the finest grain and merged for the subtotals.
    """

    def build_sketch(column: str) -> Column:
        # Hash the IDs first because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, SKETCH_BITS)

    sketches_df = (
        build_ticket_headers(orders, rules)
        .filter("opened_date IS NOT NULL")
        .groupBy("business_id", period_start("opened_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            build_sketch("ticket_id").alias("orders"),
            build_sketch("employee_server_id").alias("servers"),
        )
    )
    return sketches_df.cube("business_id", "month").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("distinct_orders"),
        hll_sketch_estimate(hll_union_agg("servers")).alias("distinct_servers"),
    )

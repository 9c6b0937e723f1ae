"""Item sales and market basket analysis. `lines` is the `current_ticket_items` mart."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from tillhouse.functions.business import is_true
from tillhouse.functions.clock import period_start
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.baskets import find_frequent_itemsets, count_item_pairs
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import greatest_per_key, build_validity_ranges
from tillhouse.schemas import QUANTITY_SUM
from tillhouse.sinks.scratch import materialize

# Items are hashed across NUM_SKETCHES frequent-item sketches, each tracking SKETCH_ITEMS items.
# The count error stays below 0.0005 of all lines, even if every line goes to the same sketch.
NUM_SKETCHES = 64
SKETCH_ITEMS = 4_096


def _exclude_voided(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_true("voided"))


def top_items_by_revenue(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top items by revenue per location and month, each with its most frequent name."""
    month = period_start("business_date", "month").alias("month")
    totals_by_name = (
        _exclude_voided(lines)
        .filter("item_id IS NOT NULL AND business_date IS NOT NULL")
        .groupBy("business_id", month, "item_id", "display_name")
        .agg(
            count("*").alias("uses"),
            F.sum("quantity").alias("quantity"),
            F.sum("price").alias("revenue"),
        )
    )
    most_frequent_name = (
        "min(struct(-uses, display_name)) FILTER (WHERE display_name IS NOT NULL)"
    )
    item_totals = totals_by_name.groupBy("business_id", "month", "item_id").agg(
        expr(most_frequent_name)["display_name"].alias("item_name"),
        F.sum("uses").alias("line_count"),
        total("quantity", QUANTITY_SUM).alias("quantity"),
        total("revenue").alias("revenue"),
    )
    rank_window = Window.partitionBy("business_id", "month").orderBy(
        desc("revenue"), "item_id"
    )
    return (
        item_totals.withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top_n)
        .selectExpr(
            "business_id",
            "month",
            "item_rank",
            "* EXCEPT (business_id, month, item_rank)",
        )
    )


def weekly_categories(lines: DataFrame) -> DataFrame:
    """Aggregate weekly revenue, orders and distinct items by location and sales category."""
    week = period_start("business_date", "week").alias("week_start")
    category_totals = (
        _exclude_voided(lines)
        .filter("business_date IS NOT NULL")
        .groupBy("business_id", week, "sales_category_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("item_id").alias("item_count"),
            total("price").alias("revenue"),
        )
    )
    week_total = F.sum("revenue").over(Window.partitionBy("business_id", "week_start"))
    return category_totals.withColumn(
        "revenue_share", safe_divide("revenue", week_total)
    )


def price_periods(lines: DataFrame) -> DataFrame:
    """Build the unit price history per item and location from lines with `receipt_line_price`.

    The daily price is the most frequent one, with ties going to the highest, so a single POS
    price override does not start a new period on a busy day.
    """
    keys = ["business_id", "item_id"]
    price_counts = (
        _exclude_voided(lines)
        .selectExpr(*keys, "business_date", "receipt_line_price AS unit_price")
        .filter(
            "item_id IS NOT NULL AND business_date IS NOT NULL AND unit_price IS NOT NULL"
        )
        .groupBy(*keys, "business_date", "unit_price")
        .count()
    )
    daily_prices = greatest_per_key(
        price_counts, [*keys, "business_date"], ["count", "unit_price"]
    )
    periods = build_validity_ranges(daily_prices, keys, "business_date", ["unit_price"])
    previous_price = lag("unit_price").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return periods.withColumn("price_change", col("unit_price") - previous_price)


def server_voids_and_discounts(lines: DataFrame) -> DataFrame:
    """Aggregate voided lines and discounts per server, alongside the location's void rate."""
    discount = expr("greatest(pre_discount_price - price, 0)")
    server_totals = materialize(
        lines.groupBy("business_id", "server_id").agg(
            count("*").alias("line_count"),
            count_if("voided").alias("voided_lines"),
            total(when(is_true("voided"), col("price"))).alias("voided_amount"),
            total(when(~is_true("voided"), discount)).alias("discount_amount"),
        )
    )
    location_void_rates = server_totals.groupBy("business_id").agg(
        safe_divide(F.sum("voided_lines"), F.sum("line_count")).alias(
            "business_void_rate"
        )
    )
    server_metrics = server_totals.withColumn(
        "void_rate", safe_divide("voided_lines", "line_count")
    )
    return lookup(server_metrics, location_void_rates, ["business_id"])


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct items of each order and the number of orders with at least one item."""
    pairs = (
        _exclude_voided(lines)
        .selectExpr("order_id AS basket", "item_id AS item")
        .dropna()
    )
    basket_items = materialize(pairs.distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return item pairs that co-occur in at least `min_orders` orders, with their lift."""
    basket_items, order_count = _build_baskets(lines)
    return count_item_pairs(basket_items, min_orders).selectExpr(
        "item_a",
        "item_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(shared) * {order_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_bundles(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find frequent itemsets of any size that meet both `min_orders` and `min_support`."""
    basket_items, order_count = _build_baskets(lines)
    return find_frequent_itemsets(
        basket_items, max(min_orders, math.ceil(min_support * order_count))
    ).select(
        array_join("items", ",").alias("item_ids"),
        size("items").alias("item_count"),
        col("shared").alias("basket_count"),
        safe_divide("shared", lit(order_count)).alias("support"),
    )


def heavy_hitters(selections: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find items on at least `min_share` of the stored lines, with estimated counts, in one scan.

    Only sketches are shuffled. They cover disjoint sets of items, so they need no merging. The
    threshold is lowered by the sketch error bound to avoid false negatives.
    """
    threshold = min_share - 0.0005
    if threshold * SKETCH_ITEMS < 1:
        raise ValueError(
            f"a share of {min_share} is too small for the sketches to resolve"
        )
    top_k_sql = f"approx_top_k(item_id, {math.ceil(1 / threshold)}, {SKETCH_ITEMS})"
    return (
        _exclude_voided(selections)
        .filter("item_id IS NOT NULL")
        .groupBy(pmod(xxhash64("item_id"), NUM_SKETCHES))
        .agg(expr(top_k_sql).alias("leaders"), count("*").alias("lines"))
        .agg(
            collect_list("leaders").alias("leaders"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            "inline(flatten(leaders)) AS (item_id, estimated_lines)", "total_lines"
        )
        .filter(col("estimated_lines") >= col("total_lines") * threshold)
    )

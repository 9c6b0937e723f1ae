"""The sales marts: tickets, their line items and the daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.business import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    business_key,
    business_type,
    null_if_business_key_missing,
    is_valid_order,
)
from tillhouse.functions.clock import local_time, is_in_time_range
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import left_join_distinct, lookup
from tillhouse.operators.timeseries import fill_gaps, flag_holidays
from tillhouse.operators.versions import get_latest_versions
from tillhouse.rules import DEFAULT_RULES, Rules

CHECK_AMOUNTS = ("amount", "tax_amount", "total_amount")
TICKET_TIMES = ("opened_date", "paid_date", "closed_date")
TICKET_COLUMNS = (
    "ticket_id",
    *BUSINESS_COLUMNS,
    "order_type",
    "approval_status",
    "employee_server_id",
    "number_of_guests",
    *CHECK_AMOUNTS,
    *TICKET_TIMES,
)


def build_ticket_headers(
    orders_df: DataFrame, rules: Rules = DEFAULT_RULES, also: Sequence[str] = ()
) -> DataFrame:
    """Build a ticket header in local time per valid order row, plus the raw columns in `also`."""
    return orders_df.filter(is_valid_order()).select(
        col("order_id").alias("ticket_id"),
        *business_key(),
        business_type("restaurant_name", rules).alias("business_type"),
        col("source").alias("order_type"),
        "approval_status",
        col("server_id").alias("employee_server_id"),
        "number_of_guests",
        *[local_time(name, rules).alias(name) for name in TICKET_TIMES],
        *also,
    )


def select_ticket_amounts(checks_df: DataFrame) -> DataFrame:
    """Select check amounts by `ticket_id`, ignoring check-level void and delete flags."""
    return checks_df.select(col("order_id").alias("ticket_id"), *CHECK_AMOUNTS)


def assemble_tickets(headers_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    """Left join distinct headers to distinct amounts. Unmatched headers get null amounts."""
    return left_join_distinct(headers_df, amounts_df, "ticket_id").selectExpr(
        *TICKET_COLUMNS
    )


def tickets(
    orders_df: DataFrame, checks_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid orders with their check amounts.

    `ticket_id` is not unique: an order has one row per distinct amount and version. Checks with
    equal amounts on the same order, such as an even split, are deduplicated to one row.
    """
    return assemble_tickets(
        build_ticket_headers(orders_df, rules), select_ticket_amounts(checks_df)
    )


def select_item_lines(selections_df: DataFrame) -> DataFrame:
    """Map selections to ticket item columns. `price` is the extended price, not the unit price."""
    return selections_df.selectExpr(
        "selection_id AS ticket_item_id",
        "order_id AS ticket_id",
        "display_name AS item_name",
        "price AS item_price",
        "tax AS item_tax_amount",
        "price + tax AS item_total_amount",
        "quantity AS item_quantity",
    )


def ticket_items(
    selections_df: DataFrame, orders_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join every raw selection record to every valid record of its order.

    Replayed records cause join fan-out; `current_ticket_items` has one row per line item.
    """
    joined_df = select_item_lines(selections_df).join(
        build_ticket_headers(orders_df, rules), "ticket_id"
    )
    return joined_df.selectExpr(
        "ticket_item_id",
        "ticket_id",
        *BUSINESS_KEY,
        "item_name",
        "item_price",
        "item_tax_amount",
        "item_total_amount",
        "item_quantity",
        *[f"{name} AS ticket_{name}" for name in TICKET_TIMES],
    )


def current_ticket_items(
    selections_df: DataFrame,
    orders_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the latest version of each selection whose latest order version is valid.

    `also` lists additional selection columns to include.
    """
    line_columns = [
        "item_id",
        "sales_category_id",
        "display_name",
        "quantity",
        "price",
        "pre_discount_price",
    ]
    order_columns = [
        "void_date",
        "deleted",
        "created_in_test_mode",
        "opened_date",
        "restaurant_external_id",
        "server_id",
    ]
    latest_lines_df = get_latest_versions(
        selections_df, "selection_id", ["voided", "order_id", *line_columns, *also]
    )
    valid_orders_df = get_latest_versions(orders_df, "order_id", order_columns).filter(
        is_valid_order()
    )
    return lookup(latest_lines_df, valid_orders_df, ["order_id"]).select(
        "selection_id",
        "order_id",
        col("restaurant_external_id").alias("business_id"),
        "server_id",
        local_time("opened_date", rules).cast("date").alias("business_date"),
        *line_columns,
        "voided",
        *also,
    )


def daily_sales(tickets_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate sales measures by business and local date opened, for days with tickets.

    `ticket_count` counts rows, not orders, so an order with two distinct checks counts twice.
    """
    business_date = col("opened_date").cast("date").alias("business_date")
    return tickets_df.groupBy(business_date, *BUSINESS_COLUMNS).agg(
        count("ticket_id").alias("ticket_count"),
        count_if(is_in_time_range("opened_date", rules.lunch)).alias(
            "lunch_ticket_count"
        ),
        count_if(is_in_time_range("opened_date", rules.dinner)).alias(
            "dinner_ticket_count"
        ),
        safe_divide(F.sum("total_amount"), count("total_amount")).alias(
            "avg_ticket_amount"
        ),
        F.sum("total_amount").alias("total_ticket_amount"),
        F.min("total_amount").alias("min_ticket_amount"),
        F.max("total_amount").alias("max_ticket_amount"),
    )


def sales_series(
    tickets_df: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return gap-filled daily sales up to the run date for every business with any ticket."""
    daily_df = daily_sales(
        tickets_df.withColumn(
            "opened_date", null_if_business_key_missing("opened_date")
        ),
        rules,
    )
    return fill_gaps(
        daily_df, BUSINESS_COLUMNS, "business_date", rules.summary_days(run_date)
    )


def tickets_summarized(
    tickets_df: DataFrame,
    holidays_df: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the daily sales series with a holiday flag."""
    return flag_holidays(
        sales_series(tickets_df, run_date, rules), "business_date", holidays_df
    )

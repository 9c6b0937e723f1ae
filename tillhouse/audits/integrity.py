"""Integrity audits: primary keys, orphaned records, location name history and excluded orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from tillhouse.functions.business import BUSINESS_KEY, business_key, is_valid_order
from tillhouse.functions.clock import local_time, period_start
from tillhouse.operators.joins import semi_join, union_all
from tillhouse.operators.keys import find_key_violations
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.scratch import materialize

# Each entry is (entity, required related entity, join key).
_EXPECTED_RELATIONSHIPS = (
    ("order", "check", "order_id"),
    ("check", "order", "order_id"),
    ("check", "selection", "check_id"),
    ("selection", "order", "order_id"),
    ("selection", "check", "check_id"),
)


def mart_key_violations(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return null and duplicate keys in the labor and ticket marts.

    Only labor mart violations are `blocking`, since an order can legitimately have several tickets.
    """

    def check_key(
        table_name: str, df: DataFrame, key: str, blocking: bool
    ) -> DataFrame:
        return find_key_violations(df, key).select(
            lit(table_name).alias("table_name"), "*", lit(blocking).alias("blocking")
        )

    labor_violations = check_key(
        "staff_time_entry", entries, "staff_time_entry_id", blocking=True
    )
    return labor_violations.union(
        check_key("tickets", tickets, "ticket_id", blocking=False)
    )


def passes_key_checks(violations: DataFrame) -> bool:
    """Return True if `mart_key_violations` found no violations that block publishing."""
    return violations.filter("blocking").isEmpty()


def _find_unmatched_keys(join_key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `join_key` values that are null or missing from a table, with a flag per table."""
    tagged_keys = union_all(
        df.select(join_key, lit(name).alias("seen_in")) for name, df in tables.items()
    )
    flags = [
        expr(f"bool_or(seen_in = '{n}' AND {join_key} IS NOT NULL) AS has_{n}")
        for n in tables
    ]
    in_all_tables = " AND ".join(f"has_{name}" for name in tables)
    return materialize(
        tagged_keys.groupBy(join_key).agg(*flags).filter(f"NOT ({in_all_tables})")
    )


def find_orphans(
    orders: DataFrame, checks: DataFrame, selections: DataFrame
) -> DataFrame:
    """Find records whose parent or children are missing, for example after a partial load.

    Only the join keys are shuffled, once per key column. The unmatched keys, normally few, are then
    looked up in a second scan.
    """
    tables = {"order": orders, "check": checks, "selection": selections}
    unmatched_keys = {
        "order_id": _find_unmatched_keys("order_id", tables),
        "check_id": _find_unmatched_keys(
            "check_id", {"check": checks, "selection": selections}
        ),
    }
    orphans = union_all(
        semi_join(
            tables[entity],
            unmatched_keys[join_key].filter(f"NOT has_{related}").select(join_key),
        ).selectExpr(
            f"'{entity}_without_{related}' AS problem", f"{entity}_id AS record_id"
        )
        for entity, related, join_key in _EXPECTED_RELATIONSHIPS
    )
    return orphans.groupBy("problem", "record_id").agg(count("*").alias("row_count"))


def count_order_outcomes(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count order rows by business, month and outcome (valid, or the first exclusion reason)."""
    outcome = (
        when(is_valid_order(), "valid")
        .when(col("deleted"), "deleted")
        .when(col("void_date").isNotNull(), "voided")
        .when(col("created_in_test_mode"), "test")
        .otherwise("unknown_flag")
    )
    return orders.groupBy(
        col("restaurant_external_id").alias("business_id"),
        period_start(local_time("opened_date", rules), "month").alias("month"),
        outcome.alias("outcome"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        count_if("voided").alias("flagged_voided_rows"),
    )


def get_name_history(
    orders: DataFrame, time_entries: DataFrame, locations: DataFrame
) -> DataFrame:
    """List every name and address loaded for a location; each pair has its own summary series."""
    location_records = union_all(
        df.select(*business_key(), "modified_date", lit(is_order).alias("is_order"))
        for df, is_order in ((orders, True), (time_entries, False))
    )
    history = location_records.groupBy(*BUSINESS_KEY).agg(
        count_if("is_order").alias("order_rows"),
        count_if(~col("is_order")).alias("entry_rows"),
        F.min("modified_date").alias("first_seen"),
        F.max("modified_date").alias("last_seen"),
    )
    join_condition = "business_id = external_id AND business_name <=> name AND business_address <=> address"
    return history.join(locations, expr(join_condition), "left").selectExpr(
        *history.columns, "external_id IS NOT NULL AS is_current"
    )

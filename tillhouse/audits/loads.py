"""Extract and load audits: record counts, batch totals and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tillhouse.feeds import ORDER_FEED, Feed, LoadSpec
from tillhouse.functions import json_values as J
from tillhouse.functions.business import is_non_empty
from tillhouse.functions.measures import total
from tillhouse.operators.cumulative import running_total
from tillhouse.operators.flatten import LINEAGE_COLUMNS
from tillhouse.operators.joins import union_all
from tillhouse.rules import DayRange
from tillhouse.sinks.scratch import materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.responses import count_records, spread, explode_responses


def load_counts(
    warehouse: Warehouse,
    specs: Sequence[LoadSpec],
    by: Sequence[str],
    days: DayRange | None = None,
) -> DataFrame:
    """Return row count, distinct ID count and last modified time per raw table and `by` columns."""

    def read_raw_table(spec: LoadSpec) -> DataFrame:
        table = warehouse.raw(spec)
        schema_ddl = ", ".join(
            [spec.schema.toDDL(), *map(" ".join, LINEAGE_COLUMNS.items())]
        )
        df = table.read(days.dates()) if days else table.read_or_empty(schema_ddl)
        return df.selectExpr(
            f"'{spec.table}' AS table_name", f"{spec.key} AS own_id", "*"
        )

    combined_df = union_all(map(read_raw_table, specs))
    return combined_df.groupBy("table_name", *by).agg(
        count("*").alias("row_count"),
        count_distinct("own_id").alias("distinct_ids"),
        F.max("modified_date").alias("last_modified"),
    )


def compute_order_batch_totals(warehouse: Warehouse) -> DataFrame:
    """Return order, check and selection row counts and the check total per batch with orders."""
    orders, checks, selections = (
        warehouse.raw(spec).read() for spec in ORDER_FEED.levels
    )
    combined_df = union_all(
        [
            orders.selectExpr("batch_id", "1 AS order_row"),
            checks.selectExpr("batch_id", "1 AS check_row", "total_amount"),
            selections.selectExpr("batch_id", "1 AS selection_row"),
        ]
    )
    totals = combined_df.groupBy("batch_id").agg(
        count("order_row").alias("order_rows"),
        count("check_row").alias("check_rows"),
        count("selection_row").alias("selection_rows"),
        total("total_amount").alias("total_amount"),
    )
    return totals.filter("order_rows > 0")


def compute_created_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the creation time range per table and batch, to detect late or unexpected records."""
    combined_df = union_all(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return (
        combined_df.filter("created_date IS NOT NULL")
        .groupBy("table_name", "batch_id", "location_id", "extract_date")
        .agg(
            F.min("created_date").alias("earliest_created"),
            F.max("created_date").alias("latest_created"),
        )
    )


def count_employees_per_batch(time_entries: DataFrame) -> DataFrame:
    """Return the distinct employees in each batch of loaded time entries."""
    entries_with_employee = time_entries.filter(is_non_empty("employee_id"))
    return entries_with_employee.select(
        "batch_id", "employee_id", "location_id", "extract_date"
    ).distinct()


def count_records_per_page(pages: DataFrame) -> DataFrame:
    """Count records per fetched page (NULL if unusable), with a running total per attempt."""
    counts = materialize(
        count_records(spread(pages), ORDER_FEED).selectExpr(
            "batch_id",
            "attempt",
            "page",
            "status",
            "bigint(record_count) AS record_count",
        )
    )
    return running_total(
        counts, ["batch_id", "attempt"], "page", "record_count", "running_total"
    )


def _explode_response_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field of every record in a feed's parseable responses."""
    levels = [spec for spec in feed.levels if not spec.is_link]
    documents = explode_responses(
        spread(responses).select("extract_date", "status", "body")
    )
    nested_df = documents.selectExpr(
        "extract_date", f"array(document) AS {levels[0].table}"
    )
    for parent, child in zip(levels, levels[1:]):
        children_sql = f"coalesce({J.get_field('node', child.nested_in, 'array<variant>')}, array())"
        flatten_sql = f"flatten(transform({parent.table}, node -> {children_sql}))"
        nested_df = nested_df.withColumn(child.table, expr(flatten_sql))
    stack_args = ", ".join(f"'{spec.entity}', {spec.table}" for spec in levels)
    return (
        nested_df.selectExpr(
            "extract_date", f"stack({len(levels)}, {stack_args}) AS (level, nodes)"
        )
        .selectExpr("extract_date", "level", "explode(nodes) AS node")
        .selectExpr(
            "extract_date",
            "level",
            "explode(try_cast(node AS map<string, variant>)) AS (field_name, value)",
        )
    )


def profile_schema_drift(responses: Sequence[tuple[Feed, DataFrame]]) -> DataFrame:
    """Return the occurrence count and date range of each field name and JSON type in the feeds.

    Loads silently drop unknown fields and null out unexpected objects; this audit exposes both.
    """
    fields = union_all(_explode_response_fields(df, feed) for feed, df in responses)
    json_type = expr(J.json_type("value")).alias("json_type")
    return fields.groupBy("level", "field_name", json_type).agg(
        count("*").alias("occurrences"),
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
    )

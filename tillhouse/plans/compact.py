"""Compact the append-only raw tables, removing exact duplicates left by retried loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tillhouse.feeds import RAW_TABLES, LoadSpec
from tillhouse.functions.clock import period_start
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import Tables


def compact_raw_tables(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write a deduplicated copy of each raw table, partitioned by creation month.

    The inputs are not modified. Returns the row counts before and after, and the distinct ID
    count, per table and month.
    """

    def compact_table(spec: LoadSpec) -> DataFrame:
        df = tables[spec.table].withColumn(
            "created_month", period_start("created_date", "month")
        )
        target = warehouse.curated(f"compacted_{spec.table}", "created_month")
        compacted = target.replace(df.distinct()).read()
        before = df.selectExpr("created_month", "false AS written")
        after = compacted.selectExpr(
            "created_month", "true AS written", f"{spec.key} AS id"
        )
        return union_all([before, after]).withColumn("table_name", lit(spec.table))

    audit_dfs = run_concurrently(
        warehouse.spark, [partial(compact_table, spec) for spec in RAW_TABLES]
    )
    return (
        union_all(audit_dfs)
        .groupBy("table_name", "created_month")
        .agg(
            count_if(~col("written")).alias("rows_before"),
            count_if("written").alias("rows_after"),
            count_distinct("id").alias("distinct_ids"),
        )
    )

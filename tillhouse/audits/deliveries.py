"""Delivery audits: batch outcomes, arrival lag and column changes in redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, xxhash64

from tillhouse.feeds import LoadSpec
from tillhouse.functions.clock import local_time
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.joins import lookup
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.responses import Scan


def summarize_batch_outcomes(scan_result: Scan) -> DataFrame:
    """Return each batch's selected attempt, failure flag, and document and rejection counts."""
    counts = scan_result.documents.groupBy("batch_id").agg(
        count("*").alias("document_count"), count("reason").alias("refused_count")
    )
    return scan_result.batches.join(counts, "batch_id", "left").selectExpr(
        "batch_id",
        "location_id",
        "extract_date",
        "attempt",
        "failure IS NOT NULL AS failed",
        "coalesce(document_count, 0) AS document_count",
        "coalesce(refused_count, 0) AS refused_count",
    )


def compute_delivery_lags(
    loaded_orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count order deliveries by location and lag in days from local order date to extract date.

    `share_by_then` is the cumulative share of deliveries. It indicates how long a day in the sales
    summary is still likely to be restated.
    """
    lag = datediff("extract_date", local_time("opened_date", rules).cast("date"))
    counts = (
        loaded_orders.filter("opened_date IS NOT NULL")
        .groupBy("location_id", lag.alias("lag_days"))
        .agg(count("*").alias("delivery_count"))
    )
    location_window = Window.partitionBy("location_id")
    cumulative_count = F.sum("delivery_count").over(location_window.orderBy("lag_days"))
    return counts.withColumn(
        "share_by_then",
        safe_divide(cumulative_count, F.sum("delivery_count").over(location_window)),
    )


def count_column_changes(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Count, for each column of a raw table, the records whose value differs between deliveries.

    A change in a column exposed by a mart produces a second row for the record in that mart.
    Records are first filtered to those delivered more than once, so few other rows are shuffled in
    full. The filter uses a hash of the key, while the comparison uses the actual key and values.
    """
    columns = [name for name in spec.schema.names if name != spec.key]
    hashed_df = df.dropna(subset=spec.key).withColumn("_hash", xxhash64(spec.key))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    change_flags = [
        expr(
            f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        ).alias(name)
        for name in columns
    ]
    return (
        lookup(
            apply_bloom_filter(hashed_df, duplicate_hashes, "_hash"),
            duplicate_hashes,
            ["_hash"],
            "left_semi",
        )
        .groupBy("_hash", spec.key)
        .agg(*change_flags)
        .selectExpr(*[f"count_if({name}) AS {name}" for name in columns])
        .unpivot([], columns, "column_name", "changed_records")
        .filter("changed_records > 0")
    )

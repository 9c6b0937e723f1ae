"""Monthly employee turnover per location: new hires, rehires, departures and transfers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
)

from tillhouse.functions.business import is_non_empty
from tillhouse.functions.clock import period_start
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import union_all
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.scratch import materialize


def monthly_turnover(
    entries: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headcount and turnover per location for each completed month of the summary period.

    Time entries are first deduplicated by employee, location and month, so window partition size
    is bounded by the number of months or locations.
    """
    active_df = materialize(
        entries.filter(is_non_empty("staff_id") & col("time_entry_date").isNotNull())
        .select(
            "staff_id",
            "business_id",
            period_start("time_entry_date", "month").alias("month"),
        )
        .distinct()
    )
    staff_location_window = Window.partitionBy("staff_id", "business_id").orderBy(
        "month"
    )
    status_sql = """CASE WHEN before IS NULL THEN 'new'
        WHEN before < add_months(month, -1) THEN 'returning' ELSE 'staying' END"""
    exit_sql = "if(after <=> add_months(month, 1), NULL, 'left')"
    events_df = (
        active_df.withColumn("before", lag("month").over(staff_location_window))
        .withColumn("after", lead("month").over(staff_location_window))
        .selectExpr(
            "staff_id",
            "business_id",
            f"stack(2, month, {status_sql}, add_months(month, 1), {exit_sql}) AS (month, event)",
        )
        .filter("event IS NOT NULL")
    )
    event = col("event")
    is_active_in_chain = bool_or(event != "left").over(
        Window.partitionBy("staff_id", "month")
    )

    start = rules.first_summary_day.replace(day=1)
    end = (run_date.replace(day=1) - timedelta(1)).replace(day=1)
    months = sequence(lit(start), lit(max(start, end)), expr("INTERVAL 1 MONTH"))
    calendar_df = (
        active_df.select("business_id").distinct().withColumn("month", explode(months))
    )
    previous_headcount = count_if(event.isin("staying", "left"))
    return (
        union_all(
            [events_df.withColumn("works_somewhere", is_active_in_chain), calendar_df]
        )
        .filter(col("month").between(start, end))
        .groupBy("business_id", "month")
        .agg(
            count_if(event != "left").alias("active_count"),
            count_if(event == "new").alias("new_count"),
            count_if(event == "returning").alias("returning_count"),
            count_if(event == "left").alias("left_count"),
            count_if((event == "left") & col("works_somewhere")).alias("moved_count"),
            safe_divide(count_if(event == "left"), previous_headcount).alias(
                "turnover_rate"
            ),
        )
    )

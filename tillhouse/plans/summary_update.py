"""Incremental updates to the published sales summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.feeds import CHECKS, ORDERS
from tillhouse.functions.business import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    null_if_business_key_missing,
)
from tillhouse.marts import sales
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.timeseries import fill_gaps, flag_holidays
from tillhouse.plans.growth import (
    get_increments_since,
    build_commit_token,
    union_with_history,
)
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import Tables

SUMMARY_KEY = ("business_date", *BUSINESS_KEY)


def keep_sales_summary(
    stored: Tables, warehouse: Warehouse, run_date: date, rules: Rules = DEFAULT_RULES
) -> None:
    """Apply newly loaded rows to the summary and write the changes to an audit table.

    Falls back to a full rebuild from the published tickets if rows were removed or the rules
    changed since the last update.
    """
    summary = warehouse.mart("tickets_summarized")
    specs = (ORDERS, CHECKS)
    versions = [warehouse.raw(spec).current() for spec in specs]
    holidays = stored["us_holidays"]
    token = build_commit_token(versions, rules)
    if not (increments := get_increments_since(summary, versions, rules)):
        rebuilt = sales.tickets_summarized(
            warehouse.mart("tickets").read(), holidays, run_date, rules
        )
        summary.draft(rebuilt, token=token).commit()
        return
    base_tables = {"us_holidays": holidays}
    delta_tables = {}
    for spec, increment in zip(specs, increments, strict=True):
        base_tables[spec.table] = union_with_history(stored, spec, increment.before)
        delta_tables[spec.table] = increment.added
    changes = update_sales_summary(
        summary, base_tables, delta_tables, run_date, rules, token
    )
    warehouse.audit("sales_summary_changes").replace(changes)


def update_sales_summary(
    summary: Table,
    stored: Tables,
    delta_tables: Tables,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    token: str | None = None,
) -> DataFrame:
    """Update `summary`, built from `stored`, to match a full rebuild that includes `delta_tables`.

    Tickets are recomputed only for dates after the summary's latest date and for business days
    affected by a new order, or by a new check through its order. The history is scanned once to
    find those days, and only their rows are deduplicated, joined and aggregated.

    Returns the rows that were inserted, or whose ticket count or total changed.
    """
    old_summary = summary.read()
    max_date = old_summary.agg(F.max("business_date")).first()[0]

    def build_dated_headers(tables: Tables) -> DataFrame:
        df = sales.build_ticket_headers(tables["pos_orders"], rules)
        return df.withColumn("business_date", col("opened_date").cast("date"))

    stored_headers = build_dated_headers(stored)
    new_headers = build_dated_headers(delta_tables)
    new_amounts = sales.select_ticket_amounts(delta_tables["order_checks"])
    amounts = sales.select_ticket_amounts(stored["order_checks"]).union(new_amounts)
    is_affected = col("is_billed") | (col("business_date") > lit(max_date))

    with scratch_folder(summary.spark) as scratch:
        billed_ids = new_amounts.select("ticket_id").dropna().distinct()
        billed_flags = materialize(
            billed_ids.withColumn("is_billed", lit(True)), scratch
        )
        stale_headers = stored_headers.join(billed_flags, "ticket_id", "left").filter(
            is_affected
        )
        changed_headers = new_headers.unionByName(stale_headers.drop("is_billed"))
        affected_days = materialize(
            changed_headers.select(*SUMMARY_KEY).distinct(), scratch
        )
        headers = materialize(
            semi_join(stored_headers.union(new_headers), affected_days), scratch
        )
        affected_amounts = materialize(
            semi_join(amounts, headers.select("ticket_id")), scratch
        )

        tickets = sales.assemble_tickets(headers, affected_amounts)
        unchanged = anti_join(old_summary, affected_days).drop("is_holiday")
        dated_tickets = tickets.withColumn(
            "opened_date", null_if_business_key_missing("opened_date")
        )
        daily = unchanged.unionByName(sales.daily_sales(dated_tickets, rules))
        series = fill_gaps(
            daily, BUSINESS_COLUMNS, "business_date", rules.summary_days(run_date)
        )
        merged = flag_holidays(series, "business_date", stored["us_holidays"])
        return diff_summaries(
            old_summary, summary.draft(merged, token=token).commit().read()
        )


def diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows of `new` that are missing from `old` ('insert') or whose metrics differ ('update')."""

    def select_metrics(summary: DataFrame, prefix: str) -> DataFrame:
        return summary.selectExpr(
            f"struct({', '.join(SUMMARY_KEY)}) AS summary_key",
            f"ticket_count AS {prefix}_ticket_count",
            f"total_ticket_amount AS {prefix}_total_amount",
        )

    is_unchanged = "old_ticket_count <=> new_ticket_count AND old_total_amount <=> new_total_amount"
    return (
        select_metrics(new, "new")
        .join(select_metrics(old, "old"), "summary_key", "left")
        .filter(f"NOT ({is_unchanged})")
        .selectExpr(
            "summary_key.*",
            "if(old_ticket_count IS NULL, 'insert', 'update') AS change_type",
            "old_ticket_count",
            "new_ticket_count",
            "old_total_amount",
            "new_total_amount",
        )
    )

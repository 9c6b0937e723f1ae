"""SCD Type 2 history of employee name, email, status and location, built from daily rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.versions import greatest_per_key, build_validity_ranges
from tillhouse.sinks.table import distinct_days
from tillhouse.sinks.warehouse import Warehouse

TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "deleted",
    "restaurant_external_id",
)


def merge_rosters(warehouse: Warehouse, employees: DataFrame) -> DataFrame:
    """Merge loaded roster rows into the history table, and return that table.

    Rosters may arrive out of order or more than once, so the latest snapshot per employee and day
    is stored alongside the history. Versions that began before the earliest incoming date are
    reused, and only snapshots from that date onward are reprocessed.
    """
    snapshot_table = warehouse.curated("employee_sightings", "extract_date")
    history = warehouse.curated("employee_history")
    keys = ["employee_id", "extract_date"]
    order_by = ["batch_id", "position"]

    updates = employees.filter("employee_id IS NOT NULL").select(
        *keys, *order_by, *TRACKED_COLUMNS
    )
    days = distinct_days(updates, "extract_date")
    if not days and history.exists():
        return history.read()
    if snapshot_table.exists():
        updates = updates.unionByName(snapshot_table.read(days))
    snapshots = snapshot_table.replace(
        greatest_per_key(updates, keys, [*order_by, *TRACKED_COLUMNS]), days
    ).read()

    snapshots = snapshots.select(*keys, *TRACKED_COLUMNS)
    if history.exists():
        start_date = lit(min(days)).cast("date")
        prior_versions = history.read().filter(col("valid_from") < start_date)
        snapshots = snapshots.filter(col("extract_date") >= start_date).union(
            prior_versions.select("employee_id", "valid_from", *TRACKED_COLUMNS)
        )
    return history.replace(
        build_validity_ranges(
            snapshots, ["employee_id"], "extract_date", TRACKED_COLUMNS
        )
    ).read()

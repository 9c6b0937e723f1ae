"""Append-only changelog tables for streaming inserts and deletes.

Each stored row has a `CHANGE_COLUMN`: 1 for an insert, -1 for a retraction. An incremental batch
therefore writes only its delta. Readers sum the changes, and compaction persists the net result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import semi_join
from tillhouse.sinks.table import Partitions, Table

CHANGE_COLUMN = "_change"


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes for each distinct row, dropping rows that net to zero."""
    columns = [name for name in changes.columns if name != CHANGE_COLUMN]
    net_df = changes.groupBy(*columns).agg(
        F.sum(CHANGE_COLUMN).cast("int").alias(CHANGE_COLUMN)
    )
    return net_df.filter(f"{CHANGE_COLUMN} != 0")


def append_changes(
    table: Table, df: DataFrame, keys: DataFrame, partitions: Partitions, token: str
) -> DataFrame:
    """Append and return the changes that replace the rows matching `keys` with `df`.

    Rows in `df` must be distinct, and existing rows for `keys` must be in `partitions`. A replay
    with the same idempotency `token` writes nothing and returns the same changes.
    """
    changes = df.withColumn(CHANGE_COLUMN, lit(1))
    if current := table.current():
        retractions = semi_join(current.read(partitions), keys).withColumn(
            CHANGE_COLUMN, -col(CHANGE_COLUMN)
        )
        changes = net_changes(changes.unionByName(retractions))
    return table.append(changes, token).added().read()


def consolidate(table: Table) -> None:
    """Compact a table's fragmented partitions, dropping any changes that net to zero."""
    table.consolidate(
        net_changes if CHANGE_COLUMN in table.published().schema.names else None
    )

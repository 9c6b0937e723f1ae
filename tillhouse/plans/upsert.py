"""Upserts into tables that hold only the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.feeds import LoadSpec
from tillhouse.functions.clock import period_start
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.keys import KeyViolation, find_key_violations
from tillhouse.operators.versions import get_latest_versions
from tillhouse.session import run_concurrently
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sinks.table import Version, distinct_days
from tillhouse.sinks.warehouse import Warehouse


class CurrentRecords:
    """The latest version of each record in a raw table, partitioned by `period` of last change.

    The result depends only on the rows merged so far, not on their order or batching. Deleted
    records are kept as tombstones so that a late-arriving older version cannot restore them.
    """

    def __init__(self, warehouse: Warehouse, spec: LoadSpec, period: str = "month"):
        self.spec = spec
        self.period = period
        self.table = warehouse.curated(f"current_{spec.table}", "period")
        self.without_id = warehouse.quarantine(f"{spec.table}_without_id")

    def read(self) -> DataFrame:
        """Return one row per record, including deleted records."""
        return self.table.read().drop("period")

    def read_live(self) -> DataFrame:
        """Return records whose latest version has `deleted` set to false (NULL is excluded)."""
        return self.read().filter(~col("deleted"))

    def merge(self, updates: DataFrame) -> None:
        """Upsert records, keeping the latest version. Rows with a null key are quarantined."""
        updates = updates.selectExpr(*self.spec.schema.names)
        run_concurrently(
            self.table.spark,
            [lambda: self._merge(updates), lambda: self._set_aside(updates)],
        )

    def _merge(self, updates: DataFrame) -> None:
        """Upsert, comparing only the incoming keys and rewriting only partitions that hold them."""
        if not self.table.exists():
            draft = self.table.draft(self._winners(updates))
            return self._commit_if_unique(draft, draft.read())
        with scratch_folder(self.table.spark) as scratch:
            # Materialize the ids so Spark knows their size and can join a daily batch without
            # shuffling the history.
            ids = materialize(updates.select(self.spec.key).distinct(), scratch)
            partitions = distinct_days(semi_join(self.table.read(), ids), "period")
            existing = self.table.read(partitions)
            latest = self._winners(
                semi_join(existing, ids).drop("period").unionByName(updates)
            )
            draft = self.table.draft(
                anti_join(existing, ids).unionByName(latest), partitions
            )
            return self._commit_if_unique(draft, semi_join(draft.read(), ids))

    def _commit_if_unique(self, draft: Version, merged: DataFrame) -> None:
        if not find_key_violations(merged, self.spec.key).isEmpty():
            raise KeyViolation(
                f"{self.spec.key} would not be unique in {self.table.path}"
            )
        draft.commit()

    def _winners(self, df: DataFrame) -> DataFrame:
        latest = get_latest_versions(df, self.spec.key)
        return latest.withColumn("period", period_start("modified_date", self.period))

    def _set_aside(self, updates: DataFrame) -> None:
        null_key_rows = updates.filter(col(self.spec.key).isNull()).distinct()
        if self.without_id.exists():
            null_key_rows = anti_join(null_key_rows, self.without_id.read())
        self.without_id.append(null_key_rows)

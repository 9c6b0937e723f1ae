"""Expose rows from committed loads as streaming sources for the live tables.

A raw table's directory cannot be streamed directly because it also contains uncommitted and
rewritten files. Instead, a lightweight stream tails the batch log's commits and copies each new
batch's rows to an outbox directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import Feed, LoadSpec
from tillhouse.plans.handover import deliver_new_batches
from tillhouse.sinks.files import Folder
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import INCREMENT_SIZE, escape_glob
from tillhouse.streaming.runner import start_stream


class LoadedRows:
    """Streams the rows that `ingest`, `daily` or `backfill` loads into the given feed `tables`."""

    def __init__(self, warehouse: Warehouse, feed: Feed, tables: Sequence[LoadSpec]):
        self.warehouse = warehouse
        self.feed = feed
        self.tables = tables

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that copies each committed load to the outbox."""
        commits = self.warehouse.batch_log(self.feed).commits
        records = self.warehouse.spark.readStream.text(
            f"{escape_glob(commits.address())}/*.json"
        )
        name = f"loaded_{self.feed.name}"
        return start_stream(
            records, self.warehouse, name, self._pass_on, every, staged=False
        )

    def stream(self, spec: LoadSpec) -> DataFrame:
        """Return a streaming DataFrame of the rows that `start` writes to a table's outbox."""
        spark = self.warehouse.spark
        outbox_path = self.warehouse.outbox(spec.table)
        Folder(spark, outbox_path).create()
        reader = spark.readStream.schema(spec.schema).option(
            "maxBytesPerTrigger", INCREMENT_SIZE
        )
        return reader.option("recursiveFileLookup", True).parquet(outbox_path)

    def _pass_on(self, _commits: DataFrame, _token: str) -> None:
        deliver_new_batches(
            self.warehouse, self.feed, self.tables, "streams", self._receive
        )

    def _receive(self, table: str, df: DataFrame, delivery_id: str) -> None:
        outbox = Folder(self.warehouse.spark, self.warehouse.outbox(table))
        if not outbox.has(delivery_id):
            outbox.add_parquet(delivery_id, df)

"""Directory layout of the output warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillhouse.feeds import ORDERS, SELECTIONS, DeclaredTable, Feed, LoadSpec
from tillhouse.session import apply_defaults
from tillhouse.sinks.catalog import Namespace
from tillhouse.sinks.files import Folder
from tillhouse.sinks.scratch import scratch_folder
from tillhouse.sinks.table import Table

AREAS = ("raw", "quarantine", "control", "curated", "marts", "audits", "live")

# Raw tables that the persistent line items view depends on.
_NAMED_RAW_TABLES = {spec.table: spec for spec in (ORDERS, SELECTIONS)}


def loaded_view_name(spec: LoadSpec) -> str:
    """Return the name of the view over a raw table's loaded rows."""
    return f"loaded_{spec.table}"


class Warehouse:
    """Resolves the tables under a root directory.

    Brand copies are written to `brand_root`, which can be a separate location so that a brand's
    analysts get access to that directory only. If `namespace` is set, each mart is also registered
    as a catalog view of the same name, with its brand copy in `<namespace>_brand`. The views are
    refreshed on every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        brand_root: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")
        self.brand_root = str(brand_root or f"{self.root}/brand").rstrip("/")
        self.namespace, self.brand_namespace = (
            Namespace(spark, name, f"{self.root}/catalog/{name}") if namespace else None
            for name in (namespace, f"{namespace}_brand")
        )

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark).path, namespace=namespace)

    def _table(self, area: str, name: str, partition_by: str | None = None) -> Table:
        on_commit = None
        if self.namespace and area == "marts":
            on_commit = partial(self.namespace.point, name)
        elif self.namespace and area == "raw" and (spec := _NAMED_RAW_TABLES.get(name)):
            on_commit = partial(
                self.namespace.point, loaded_view_name(spec), schema=spec.schema
            )
        return Table(self.spark, f"{self.root}/{area}/{name}", partition_by, on_commit)

    def raw(self, spec: LoadSpec | DeclaredTable) -> Table:
        """Return a raw table, which has one row per record received, with its source batch."""
        return self._table("raw", spec.table, "extract_date")

    def quarantine(self, name: str, partition_by: str | None = None) -> Table:
        """Return a quarantine table of rejected rows and their rejection reasons."""
        return self._table("quarantine", name, partition_by)

    def refused_documents(self, feed: Feed) -> Table:
        """Return the table of a feed's documents that fail validation, with payload and reason."""
        return self.quarantine(f"{feed.name}_documents", "extract_date")

    def failed_batches(self, feed: Feed) -> Table:
        """Return the table of a feed's batches to refetch, with the reason in `failure`."""
        return self.quarantine(f"{feed.name}_batches", "extract_date")

    def control(self, name: str, partition_by: str | None = None) -> Table:
        """Return a control table, which persists job state between runs."""
        return self._table("control", name, partition_by)

    def batch_log(self, feed: Feed) -> Table:
        """Return the batch log, with one row per processed batch, successful or failed."""
        return self.control(f"{feed.name}_batches", "extract_date")

    def curated(self, name: str, partition_by: str | None = None) -> Table:
        """Return a curated table of merged or compacted raw rows."""
        return self._table("curated", name, partition_by)

    def mart(self, name: str) -> Table:
        """Return a chain-wide mart."""
        return self._table("marts", name)

    def brand_mart(self, name: str) -> Table:
        """Return the brand copy of a mart, which has the same name."""
        on_commit = self.brand_namespace and partial(self.brand_namespace.point, name)
        return Table(self.spark, f"{self.brand_root}/{name}", on_commit=on_commit)

    def marts(self, brand: bool = False) -> dict[str, Table]:
        """Return the published marts by name, or the published brand copies if `brand` is set."""
        names = Folder(self.spark, f"{self.root}/marts").names()
        tables = {
            name: self.brand_mart(name) if brand else self.mart(name) for name in names
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def audit(self, name: str) -> Table:
        """Return an audit table, which holds a job's run report."""
        return self._table("audits", name)

    def live(self, name: str, partition_by: str | None = None) -> Table:
        """Return a table maintained by a streaming query."""
        return self._table("live", name, partition_by)

    def brand_live(self, name: str, partition_by: str | None = None) -> Table:
        """Return the brand copy of a live table."""
        return Table(self.spark, f"{self.brand_root}/live_{name}", partition_by)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, which must stay with its output tables."""
        return f"{self.root}/streams/{name}"

    def outbox(self, table: str) -> str:
        """Return the path where a raw table's new rows are staged for downstream streams."""
        return f"{self.root}/outbox/{table}"

    def tables(self) -> list[Table]:
        """List every table that has a directory in this warehouse, including brand copies."""
        names = {
            area: Folder(self.spark, f"{self.root}/{area}").names() for area in AREAS
        }
        brand_tables = [
            *map(self.brand_mart, names["marts"]),
            *map(self.brand_live, names["live"]),
        ]
        chain_tables = [
            self._table(area, name) for area in AREAS for name in names[area]
        ]
        return chain_tables + [
            table for table in brand_tables if Folder(self.spark, table.path).exists()
        ]

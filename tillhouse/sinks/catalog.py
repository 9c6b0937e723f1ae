"""Catalog views that give versioned tables stable names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sinks.files import Folder
from tillhouse.sinks.table import Version


def quoted(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def build_select_sql(path: str | None, schema: StructType) -> str:
    """Build a SELECT of the `schema` columns from a Parquet `path`, or of no rows if it is None."""
    if path is None:
        nulls = (
            f"cast(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    return f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(path)}"


@dataclass(frozen=True)
class Namespace:
    """A catalog schema that contains only views, created at `location` on first use."""

    spark: SparkSession
    name: str
    location: str

    def full_name(self, view: str) -> str:
        """Return the quoted, fully qualified name of a view."""
        return ".".join(map(quoted, [*self.name.split("."), view]))

    def define(self, view: str, query: str) -> None:
        """Atomically create or replace a view.

        Skipped if the query is unchanged, since Spark lists all underlying files to define a view.
        """
        if self._query_of(view) == query.strip():
            return
        schema = ".".join(map(quoted, self.name.split(".")))
        location = Folder(self.spark, self.location)
        escaped_uri = location.address().replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{escaped_uri}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def point(
        self, view: str, version: Version, schema: StructType | None = None
    ) -> None:
        """Pin a view to one table version, optionally selecting only the columns in `schema`."""
        root = Folder(self.spark, version.table.data_path).address()
        path_glob = (
            f"{root}/{{{','.join(version.folders)}}}" if version.folders else None
        )
        self.define(view, build_select_sql(path_glob, schema or version.schema))

    def _query_of(self, view: str) -> str | None:
        if not self.spark.catalog.tableExists(self.full_name(view)):
            return None
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.full_name(view)}").collect()
        return next(
            (row.data_type for row in details if row.col_name == "View Text"), None
        )

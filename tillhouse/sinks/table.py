"""Versioned Parquet tables with atomic commits.

Overwriting a directory corrupts the table if the job fails midway, and Spark cannot overwrite a
path that it is reading. Each write therefore goes to a new directory, and a small commit record
then lists the directories that make up the table:

    pos_orders/_writes/write_id=w3f9c01d2a7b4/extract_date=2025-11-03/part-....parquet
    pos_orders/_commits/0000000001.json

Nothing is deleted, so in-flight reads can always finish. `Table.unused_folders` lists what a
retention policy may expire. A table supports one writer at a time. Parquet readers skip names
that start with an underscore, so reading the table root directly fails instead of mixing versions.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.session import estimate_input_bytes, empty_dataframe
from tillhouse.sinks.files import Folder

Partitions = Collection[date | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Inputs below this size fit in one task, even if all rows are in the same date partition.
_SMALL_INPUT_BYTES = 16 * 2**20


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def distinct_days(df: DataFrame, column: str) -> list[str | None]:
    """Collect a date column's distinct values, bounded by the date range rather than row count."""
    return [
        row[0] for row in df.select(col(column).cast("string")).distinct().collect()
    ]


def _repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition so small date partitions get one file and large ones are split across tasks.

    Small writes are dominated by the cost of opening files. Spark would coalesce them into a
    single task, so their dates are hash-partitioned across the cores instead.
    """
    if estimate_input_bytes(df) < _SMALL_INPUT_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    return df.hint("rebalance", column)


@dataclass(frozen=True)
class Version:
    """A table snapshot, visible only to its writer until `commit` is called."""

    table: Table
    number: int
    schema: StructType
    folders: list[str]
    rows_written: int
    token: str | None

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read this version, pruning directories outside `partitions` before listing files."""
        folders = self.folders if partitions is None else self.folders_of(partitions)
        spark = self.table.spark
        root = self.table.data_path
        if not folders:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", root)
        df = reader.parquet(*[f"{root}/{folder}" for folder in folders])
        return df.selectExpr(*[f"`{name}`" for name in self.schema.names])

    def folders_of(self, partitions: Partitions) -> list[str]:
        """Return the directories for the given partition values."""
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [folder for folder in self.folders if folder.rsplit("=", 1)[1] in values]

    def added(self) -> Version:
        """Return a version with only the data added by the first commit with this token."""
        previous = self.table.version(self.number - 1) if self.number > 1 else None
        if previous and self.token and previous.token == self.token:
            return previous.added()
        existing = set(previous.folders if previous else ())
        return replace(
            self, folders=[folder for folder in self.folders if folder not in existing]
        )

    def announce(self) -> None:
        """Invoke the table's `on_commit` callback, if any, e.g. to update its catalog view."""
        if self.table.on_commit:
            self.table.on_commit(self)

    def commit(self) -> Version:
        """Commit this as the table's current version. Fails on a conflicting commit."""
        record = {
            "token": self.token,
            "rows_written": self.rows_written,
            "folders": self.folders,
            "schema": self.schema.jsonValue(),
        }
        self.table.commits.add_text(_commit_file_name(self.number), json.dumps(record))
        self.announce()
        return self


class Table:
    """A versioned Parquet table, optionally partitioned by one date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        on_commit: Callable[[Version], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.on_commit = on_commit
        self.data_path = f"{path}/_writes"
        self.commits = Folder(spark, f"{path}/_commits")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""

        def is_missing(number: int) -> bool:
            return not self.commits.has(_commit_file_name(number))

        # Commit numbers are contiguous, so exponential search needs few probes even for a
        # stream's long history.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self.version(latest) if latest else None

    def version(self, number: int) -> Version:
        """Load a committed version by its 1-based number."""
        record = json.loads(self.commits.read_text(_commit_file_name(number)))
        record["schema"] = StructType.fromJson(record["schema"])
        return Version(self, number, **record)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.commits.has(_commit_file_name(1))

    def ends_with(self, token: str) -> bool:
        """Return whether the latest commit used `token`, so that a replay can be skipped."""
        current = self.current()
        return current is not None and current.token == token

    def published(self) -> Version:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return current

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest committed version, optionally limited to `partitions`."""
        return self.published().read(partitions)

    def read_or_empty(
        self, schema_ddl: str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema_ddl` if it has no commits."""
        if current := self.current():
            return current.read(partitions)
        return empty_dataframe(self.spark, StructType.fromDDL(schema_ddl))

    def draft(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        token: str | None = None,
    ) -> Version:
        """Stage the next version without committing it.

        The version contains `df` plus the existing rows outside `partitions`. If `partitions` is
        `None`, it overwrites the whole table.
        """
        return self._draft_after(self.current(), df, partitions, token)

    def draft_upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        partitions: Partitions | None = None,
        token: str | None = None,
    ) -> Version:
        """Stage an upsert that replaces the existing rows matching `keys` with `df`.

        The search for matches is limited to `partitions`, if given. Only partitions containing a
        match are rewritten; elsewhere the new rows are appended.
        """
        current = self.current()
        if current is None:
            return self._draft_after(None, df, None, token)
        affected = None
        if self.partition_by:
            affected = distinct_days(
                semi_join(current.read(partitions), keys), self.partition_by
            )
        merged_df = anti_join(current.read(affected), keys).unionByName(df)
        return self._draft_after(current, merged_df, affected, token)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> Version:
        """Overwrite the table or only `partitions`, including those with no rows in `df`."""
        return self.draft(df, partitions).commit()

    def append(self, df: DataFrame, token: str | None = None) -> Version:
        """Append `df`, unless the latest commit has the same idempotency `token`."""
        if token is not None and self.ends_with(token):
            return self.current()
        return self.draft(df, (), token).commit()

    def upsert(
        self, df: DataFrame, keys: DataFrame, partitions: Partitions | None = None
    ) -> Version:
        """Stage and commit an upsert. Keys with no row in `df` are deleted."""
        return self.draft_upsert(df, keys, partitions).commit()

    def consolidate(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact partitions fragmented by appends, applying `transform` if given."""
        current = self.published()
        folder_counts = Counter(folder.partition("/")[2] for folder in current.folders)
        fragmented = [
            name.partition("=") for name, count in folder_counts.items() if count > 1
        ]
        if not fragmented:
            return
        column = fragmented[0][0] or None
        values = [value for _, _, value in fragmented] if column else None
        table = Table(self.spark, self.path, column, self.on_commit)
        df = current.read(values)
        table.draft(transform(df) if transform else df, values, current.token).commit()

    def unused_folders(self) -> list[str]:
        """List directories left over from superseded versions and uncommitted writes."""
        current = self.current()
        referenced = set(current.folders if current else ())
        write_dirs = Folder(self.spark, self.data_path).names()
        all_folders = [
            folder for name in write_dirs for folder in self._subfolders(name) or [name]
        ]
        return [
            f"{self.data_path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _draft_after(
        self,
        base: Version | None,
        df: DataFrame,
        partitions: Partitions | None,
        token: str | None,
    ) -> Version:
        base_folders: list[str] = []
        if base is not None and partitions is not None:
            if dict(df.dtypes) != {
                f.name: f.dataType.simpleString() for f in base.schema
            }:
                raise ValueError(f"the new rows do not have the columns of {self.path}")
            base_folders = sorted(set(base.folders) - set(base.folders_of(partitions)))
        folders, count = self._write(df)
        number = base.number + 1 if base else 1
        return Version(
            self, number, df.schema.toNullable(), base_folders + folders, count, token
        )

    def _subfolders(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.data_path}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        write_dir = f"write_id=w{uuid4().hex[:16]}"
        columns = [self.partition_by] if self.partition_by else []
        if columns:
            df = _repartition_for_write(df, self.partition_by)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(*columns).parquet(f"{self.data_path}/{write_dir}")
        return (
            self._subfolders(write_dir) if columns else [write_dir]
        ), observation.get["rows"]

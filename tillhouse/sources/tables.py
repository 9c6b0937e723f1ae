"""Read input tables from a directory with one `<name>.parquet` file or subdirectory per table."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.feeds import Feed
from tillhouse.session import apply_defaults, empty_dataframe
from tillhouse.sinks.files import Folder

# Approximate bytes per micro-batch when processing a backlog, so a failure replays only that much.
INCREMENT_SIZE = 256 * 2**30


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Tables(Protocol):
    """Provides input tables by name, such as a `TableFolder` or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class TableFolder:
    """Reads the tables in `schemas.TABLES` with their declared schemas.

    A missing table is an error unless it is listed in `empty`.
    """

    def __init__(self, spark: SparkSession, path: str, empty: Collection[str] = ()):
        self.spark = apply_defaults(spark)
        self.path = str(path).rstrip("/")
        self.empty = empty

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.empty:
            return empty_dataframe(self.spark, schemas.TABLES[name])
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def address(self, name: str) -> str | None:
        """Return a table's session-independent path, or None if it is declared empty."""
        path = f"{self.path}/{name}.parquet"
        return None if name in self.empty else Folder(self.spark, path).address()

    def responses(self, feed: Feed) -> DataFrame:
        """Read the recorded API responses for a feed."""
        return self[feed.response_table]

    def stream(self, name: str, increment_size: int = INCREMENT_SIZE) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        reader = reader.option("maxBytesPerTrigger", increment_size)
        # A file stream source requires a directory unless given a glob, which also accepts a file.
        return reader.parquet(f"{escape_glob(self.path)}/{{{name}.parquet}}")

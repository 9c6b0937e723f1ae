"""Queries that round-trip stored data through the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.tables import TableFolder

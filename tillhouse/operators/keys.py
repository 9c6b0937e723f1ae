"""Primary key checks for tables that cannot declare a constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


class KeyViolation(ValueError):
    """Raised when a table cannot be published because it has null or duplicate keys."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate `key_value` with its `row_count`."""
    counts = df.groupBy(col(key).alias("key_value")).agg(count("*").alias("row_count"))
    return counts.filter("key_value IS NULL OR row_count > 1")

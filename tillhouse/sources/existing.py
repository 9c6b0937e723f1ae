"""Readers for existing catalog or database tables that use their own naming conventions.

In each reader, `names` maps canonical table names to source table names, and `columns` does the
same for column names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from tillhouse import schemas
from tillhouse.feeds import LOCATION_COLUMNS, RAW_TABLES
from tillhouse.sinks.catalog import quoted
from tillhouse.sinks.database import Database
from tillhouse.sources.tables import Tables

# Maps JSON field names to column names, since external tables may still use the JSON names.
_FIELD_NAMES = {
    key: column for spec in RAW_TABLES for column, key in spec.renamed.items()
}

# Columns that the marts read. A missing one would silently produce wrong or empty marts.
_REQUIRED_COLUMNS = {
    "us_holidays": ["holiday_date"],
    "pos_orders": [
        *[
            "order_id",
            "deleted",
            "created_in_test_mode",
            "void_date",
            "source",
            "approval_status",
        ],
        *["server_id", "number_of_guests", "opened_date", "paid_date", "closed_date"],
        *LOCATION_COLUMNS,
    ],
    "order_checks": ["order_id", "amount", "tax_amount", "total_amount"],
    "order_check_selections": [
        "selection_id",
        "order_id",
        "display_name",
        "price",
        "tax",
        "quantity",
    ],
    "time_entries": [
        *[
            "time_entry_id",
            "deleted",
            "employee_id",
            "job_id",
            "business_date",
            "in_date",
        ],
        *["out_date", "regular_hours", "hourly_wage", *LOCATION_COLUMNS],
    ],
}


class MissingColumn(ValueError):
    """A table is missing a column required by the marts."""


def _normalize_column_name(name: str) -> str:
    return _FIELD_NAMES.get(name, name).replace("_", "").lower()


def _matches(
    df: DataFrame, name: str, column_mapping: Mapping[str, str]
) -> dict[str, StructField]:
    """Map each target column to its source field, omitting unmatched columns."""
    source_fields = {
        _normalize_column_name(column.name): column for column in df.schema
    }
    matches = {
        target: source_fields.get(
            _normalize_column_name(column_mapping.get(target, target))
        )
        or source_fields.get(_normalize_column_name(target))
        for target in schemas.TABLES[name].names
    }
    return {target: column for target, column in matches.items() if column}


def _cast_column(source: StructField | None, target_type: DataType) -> Column:
    if source is None:
        return lit(None).cast(target_type)
    value = col(quoted(source.name))
    if target_type == schemas.DATE and isinstance(
        source.dataType, NumericType | StringType
    ):
        text = (
            value
            if source.dataType == schemas.TEXT
            else value.cast("long").cast("string")
        )
        value = regexp_replace(text, r"^\s*(\d{4})(\d\d)(\d\d)\s*$", "$1-$2-$3")
    return value.cast(target_type)


def conform_to_schema(
    df: DataFrame, name: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of `df` to match the schema of input table `name`.

    Name matching ignores case and underscores, so `openedDate` maps to `opened_date`. Booleans may
    be 0 or 1, and dates may be yyyyMMdd strings or numbers. Extra columns are dropped. Missing
    columns are filled with NULL, or raise `MissingColumn` if the marts require them.
    """
    matches = _matches(df, name, column_mapping or {})
    if missing := [
        column for column in _REQUIRED_COLUMNS.get(name, ()) if column not in matches
    ]:
        raise MissingColumn(
            f"{name} has no column for {', '.join(missing)}, which the marts read"
        )
    return df.select(
        [
            _cast_column(matches.get(f.name), f.dataType).alias(f.name)
            for f in schemas.TABLES[name]
        ]
    )


@dataclass(frozen=True)
class ExternalTables:
    """Reads tables from any `source` that provides DataFrames by name."""

    source: Tables
    names: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return conform_to_schema(
            self.source[self.names.get(name, name)], name, self.columns
        )


@dataclass(frozen=True)
class CatalogTables:
    """Reads tables from a namespace in the session catalog."""

    spark: SparkSession
    namespace: str
    names: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.namespace}.{self.names.get(name, name)}")
        return conform_to_schema(df, name, self.columns)


@dataclass(frozen=True)
class DatabaseTables:
    """Reads database tables, partitioning the read by modification time where available."""

    database: Database
    names: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.names.get(name, name)
        modified_field = _matches(self.database.scan(table), name, self.columns).get(
            "modified_date"
        )
        can_partition = (
            modified_field is not None and modified_field.dataType != schemas.TEXT
        )
        return conform_to_schema(
            self.database.scan(table, modified_field.name if can_partition else None),
            name,
            self.columns,
        )

"""Point-of-sale API feed definitions and their mappings to raw tables.

A *batch* is one fetch of a feed for one location and extract day; a retry is a higher *attempt*
of the same batch. A response body is a JSON array whose elements are *documents*. To add a feed,
define a schema, a `LoadSpec` per table and a `Feed`; these drive scanning, validation and loading.
Field name overrides and extra tables need only configuration: see `Feed.with_settings`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql.types import DataType, StructField, StructType

from tillhouse import schemas

# Columns populated from the locations table rather than the document.
LOCATION_COLUMNS = ("restaurant_external_id", "restaurant_name", "restaurant_address")


@dataclass(frozen=True)
class LoadSpec:
    """Mapping from the objects at one nesting level of a document to the rows of one table.

    Each column maps to the camelCase field of the same name, with these exceptions: `key` maps to
    `guid`, a column in `references` maps to the `guid` inside the named field, a column in
    `renamed` maps to the named field, and an enclosing level's key maps to that level's `guid`.
    If a parent key is also in `renamed`, the object's own value takes precedence.
    """

    table: str
    entity: str
    schema: StructType
    key: str
    nested_in: str | None = None
    references: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def has_location(self) -> bool:
        """Whether rows include the location they were fetched for."""
        return LOCATION_COLUMNS[0] in self.schema.names

    @property
    def is_link(self) -> bool:
        """Whether this is a link table, whose unversioned rows only reference other records."""
        return "modified_date" not in self.schema.names


@dataclass(frozen=True)
class DeclaredTable:
    """A user-defined table with one row per object in a nested array that is not otherwise loaded.

    The array is the `nested_in` field of the `parent` table's source objects. `fields` maps columns
    to source fields, `numbered` names the 1-based position column, and all other columns are
    inherited from the parent row. Values that cannot be cast become NULL and cause no rejections.
    """

    table: str
    parent: str
    nested_in: str
    schema: StructType
    fields: Mapping[str, str]
    numbered: str

    @property
    def has_location(self) -> bool:
        """Whether the schema includes any location columns."""
        return not set(LOCATION_COLUMNS).isdisjoint(self.schema.names)


@dataclass(frozen=True)
class Feed:
    """An API resource. `levels` is ordered from the document root to its innermost loaded array.

    Timestamps are ISO 8601, or in one of the Spark datetime patterns in `timestamp_formats`.
    """

    name: str
    response_table: str
    levels: tuple[LoadSpec, ...]
    paged: bool = False
    windowed: bool = True
    timestamp_formats: tuple[str, ...] = ()
    declared: tuple[DeclaredTable, ...] = ()

    @property
    def tables(self) -> tuple[LoadSpec | DeclaredTable, ...]:
        """All target tables of this feed."""
        return *self.levels, *self.declared

    @property
    def response_schema(self) -> StructType:
        """The schema of this feed's recorded responses."""
        return schemas.PAGED_RESPONSES if self.paged else schemas.UNPAGED_RESPONSES

    def with_settings(self, settings: Mapping[str, Mapping[str, Any]]) -> Feed:
        """Return a copy of this feed with a load spec applied. The spec may cover other feeds too.

        `fields` overrides the source fields of built-in table columns, and `tables` declares
        new tables. See `plans/example_load_spec.json` for examples of both.
        """
        overrides = settings.get("fields", {})
        tables = settings.get("tables", {})
        builtin_tables = {
            spec.table for feed in (self, *ALL_FEEDS) for spec in feed.levels
        }
        referenced_tables = {
            *overrides,
            *(table["parent"] for table in tables.values()),
        }
        if unknown := (settings.keys() - {"fields", "tables"}) | (
            referenced_tables - builtin_tables
        ):
            raise ValueError(
                f"the load spec names what does not exist: {sorted(unknown)}"
            )
        if conflicts := builtin_tables & tables.keys():
            raise ValueError(
                f"the load spec declares built-in tables: {sorted(conflicts)}"
            )

        levels = {
            spec.table: _with_fields(spec, overrides.get(spec.table, {}))
            for spec in self.levels
        }
        declared = [
            _build_declared_table(name, **{**table, "parent": levels[table["parent"]]})
            for name, table in tables.items()
            if table["parent"] in levels
        ]
        return replace(
            self, levels=tuple(levels.values()), declared=(*self.declared, *declared)
        )


def _validate_names(*names: str) -> None:
    if invalid := [
        name for name in names if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
    ]:
        raise ValueError(
            f"names in a load spec take only letters, digits and underscores: {invalid}"
        )


def _with_fields(spec: LoadSpec, fields: Mapping[str, str]) -> LoadSpec:
    _validate_names(*fields.values())
    if invalid := fields.keys() - (
        set(spec.schema.names) - {spec.key, *LOCATION_COLUMNS}
    ):
        raise ValueError(
            f"{spec.table} has no such columns to take from a field: {sorted(invalid)}"
        )
    references = {
        column: fields.get(column, key) for column, key in spec.references.items()
    }
    scalars = {
        column: key for column, key in fields.items() if column not in references
    }
    return replace(spec, references=references, renamed={**spec.renamed, **scalars})


def _build_declared_table(
    name: str,
    parent: LoadSpec,
    array: str,
    columns: Mapping[str, Mapping[str, str]],
    numbered: str = "element_number",
    inherit: Sequence[str] = (),
) -> DeclaredTable:
    fields = {column: config["field"] for column, config in columns.items()}
    _validate_names(name, array, numbered, *fields, *fields.values())
    element_fields = [
        StructField(column, DataType.fromDDL(config["type"]))
        for column, config in columns.items()
    ]
    parent_types = dict.fromkeys(LOCATION_COLUMNS, schemas.TEXT)
    parent_types |= {column.name: column.dataType for column in parent.schema}
    if unknown := set(inherit) - parent_types.keys():
        raise ValueError(f"{name} cannot inherit {sorted(unknown)} from {parent.table}")
    inherited_fields = [StructField(column, parent_types[column]) for column in inherit]
    schema = StructType(
        [StructField(numbered, schemas.INT), *inherited_fields, *element_fields]
    )
    return DeclaredTable(name, parent.table, array, schema, fields, numbered)


ORDERS = LoadSpec(
    table="pos_orders",
    entity="order",
    schema=schemas.ORDERS,
    key="order_id",
    references={"server_id": "server"},
    renamed={"table_ref": "table"},
)
CHECKS = LoadSpec(
    table="order_checks",
    entity="check",
    schema=schemas.CHECKS,
    key="check_id",
    nested_in="checks",
    renamed={"order_id": "order_id"},
)
SELECTIONS = LoadSpec(
    table="order_check_selections",
    entity="selection",
    schema=schemas.SELECTIONS,
    key="selection_id",
    nested_in="selections",
    references={
        "sales_category_id": "salesCategory",
        "item_group_id": "itemGroup",
        "item_id": "item",
        "dining_option_id": "diningOption",
    },
    renamed={"order_id": "order_id", "check_id": "check_id"},
)
TIME_ENTRIES = LoadSpec(
    table="time_entries",
    entity="time_entry",
    schema=schemas.TIME_ENTRIES,
    key="time_entry_id",
    references={"employee_id": "employeeReference", "job_id": "jobReference"},
)
EMPLOYEES = LoadSpec(
    table="employees",
    entity="employee",
    schema=schemas.EMPLOYEES,
    key="employee_id",
)
EMPLOYEE_JOBS = LoadSpec(
    table="employee_jobs",
    entity="employee_job",
    schema=schemas.EMPLOYEE_JOBS,
    key="job_id",
    nested_in="jobReferences",
)

ORDER_FEED = Feed("orders", "order_pages", (ORDERS, CHECKS, SELECTIONS), paged=True)
TIME_ENTRY_FEED = Feed("time_entries", "time_entry_responses", (TIME_ENTRIES,))
EMPLOYEE_FEED = Feed(
    "employees", "employee_responses", (EMPLOYEES, EMPLOYEE_JOBS), windowed=False
)

ALL_FEEDS = (ORDER_FEED, TIME_ENTRY_FEED, EMPLOYEE_FEED)

# The source feeds for the marts, and the four raw tables they populate.
DAILY_FEEDS = (ORDER_FEED, TIME_ENTRY_FEED)
RAW_TABLES = (ORDERS, CHECKS, SELECTIONS, TIME_ENTRIES)

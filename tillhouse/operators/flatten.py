"""Flatten nested JSON documents into typed rows according to a feed's load specs.

Each document is cast once to the feed's declared schema, in which every leaf is still a VARIANT.
The validation result and the rows for every table are then computed within the same row, so
rejecting a document for a deeply nested error requires no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.feeds import LOCATION_COLUMNS, DeclaredTable, Feed, LoadSpec
from tillhouse.functions import json_values as J
from tillhouse.schemas import TEXT

Targets = Sequence[LoadSpec | DeclaredTable]

# Columns that trace a loaded row back to its source.
LINEAGE_COLUMNS = {
    "batch_id": "bigint",
    "location_id": "string",
    "extract_date": "date",
    "page": "int",
    "position": "int",
}


def _camel_case(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _scalar_fields(feed: Feed, depth: int) -> dict[str, str]:
    """Map column names to JSON keys for the scalar fields of an object at `depth`."""
    spec = feed.levels[depth]
    excluded = {
        *LOCATION_COLUMNS,
        *spec.references,
        *(parent.key for parent in feed.levels[:depth]),
    }
    default_keys = {
        name: _camel_case(name) for name in spec.schema.names if name not in excluded
    }
    return {**default_keys, spec.key: "guid", **spec.renamed}


def text_keys(feed: Feed) -> set[str]:
    """Return the JSON keys whose values are loaded only as text, across all nesting levels."""
    key_types = [
        (key, spec.schema[column].dataType)
        for depth, spec in enumerate(feed.levels)
        for column, key in _scalar_fields(feed, depth).items()
    ]
    for table in feed.declared:
        key_types += [
            (key, table.schema[column].dataType) for column, key in table.fields.items()
        ]
    return {key for key, _ in key_types} - {
        key for key, dtype in key_types if dtype != TEXT
    }


def _declared_child_tables(feed: Feed, depth: int) -> list[DeclaredTable]:
    return [
        table for table in feed.declared if table.parent == feed.levels[depth].table
    ]


def build_document_schema(feed: Feed, depth: int = 0) -> str:
    """Build the DDL schema that a document is cast to. Fields not in the schema are dropped."""
    keys = {
        *_scalar_fields(feed, depth).values(),
        *feed.levels[depth].references.values(),
    }
    keys |= {table.nested_in for table in _declared_child_tables(feed, depth)}
    fields = [f"`{key}`: variant" for key in sorted(keys)]
    if depth + 1 < len(feed.levels):
        child_key = feed.levels[depth + 1].nested_in
        fields.append(f"`{child_key}`: array<{build_document_schema(feed, depth + 1)}>")
    return f"struct<{', '.join(fields)}>"


def _row_sql(feed: Feed, depth: int, whole: bool) -> str:
    """Build SQL for the typed row of `node<depth>`, whose ancestors are `node0` and so on.

    If `whole` is false, text columns are omitted, since they cannot fail type validation.
    """
    spec, node = feed.levels[depth], f"node{depth}"
    exprs = {
        column: J.cast_scalar(
            f"{node}.`{key}`", spec.schema[column].dataType, feed.timestamp_formats
        )
        for column, key in _scalar_fields(feed, depth).items()
    }
    for column, key in spec.references.items():
        exprs[column] = J.cast_scalar(J.get_field(f"{node}.`{key}`", "guid"), TEXT)
    for parent_depth, parent in enumerate(feed.levels[:depth]):
        inherited_key = J.cast_scalar(f"node{parent_depth}.guid", TEXT)
        exprs[parent.key] = (
            f"coalesce({exprs.get(parent.key, 'NULL')}, {inherited_key})"
        )
    selected_cols = [
        name for name in exprs if whole or spec.schema[name].dataType != TEXT
    ]
    return (
        f"struct({', '.join(f'{exprs[name]} AS `{name}`' for name in selected_cols)})"
    )


def _declared_rows_sql(feed: Feed, table: DeclaredTable, depth: int) -> str:
    """Build SQL extracting `table`'s rows from `node<depth>`, whose own row is in `read<depth>`."""
    exprs = {name: f"read{depth}.row.`{name}`" for name in table.schema.names}
    exprs[table.numbered] = "index + 1"
    for column, key in table.fields.items():
        dtype = table.schema[column].dataType
        exprs[column] = J.cast_scalar(
            J.get_field("item", key), dtype, feed.timestamp_formats
        )
    row = ", ".join(
        f"{exprs[name]} AS `{name}`" for name in exprs if name not in LOCATION_COLUMNS
    )
    items = f"coalesce(try_cast(node{depth}.`{table.nested_in}` AS array<variant>), array())"
    rows = f"transform({items}, (item, index) -> if({J.is_object('item')}, struct({row}), NULL))"
    return f"filter({rows}, found -> found IS NOT NULL)"


def _rejection_reason_sql(feed: Feed, depth: int, path: str) -> str:
    """Build SQL for the rejection reason of `node<depth>`, given its parsed form `read<depth>`."""
    spec = feed.levels[depth]
    node = f"node{depth}"
    parsed = f"read{depth}"
    errors = {f"{node} IS NULL": " is not an object"}
    for key in spec.references.values():
        value = f"{node}.`{key}`"
        errors[f"{J.is_present(value)} AND NOT {J.is_object(value)}"] = (
            f".{key} is not an object"
        )
    for column, key in _scalar_fields(feed, depth).items():
        if (dtype := spec.schema[column].dataType) != TEXT:
            cast_failed = (
                f"{parsed}.row.`{column}` IS NULL AND {J.is_scalar(f'{node}.`{key}`')}"
            )
            errors[cast_failed] = f".{key} does not fit {dtype.simpleString()}"

    child_reason = "NULL"
    if depth + 1 < len(feed.levels):
        key = feed.levels[depth + 1].nested_in
        raw_value = f"try_variant_get(document, {path} || '.{key}')"
        errors[f"{node}.`{key}` IS NULL AND {J.is_present(raw_value)}"] = (
            f".{key} is not an array"
        )
        child_reason = f"array_min({parsed}.children.reason)"
    branches = " ".join(
        f"WHEN {cond} THEN {path} || '{error}'" for cond, error in errors.items()
    )
    return f"CASE {branches} ELSE {child_reason} END"


def _read(feed: Feed, tables: Targets, depth: int = 0, path: str = "'$'") -> str:
    """Build SQL that recursively parses and validates `node<depth>`, located at the JSON `path`.

    It evaluates to a struct of the rejection `reason`, if any, and an array of rows for each table.
    """
    spec, parsed = feed.levels[depth], f"read{depth}"
    is_target = any(
        table in tables for table in (spec, *_declared_child_tables(feed, depth))
    )
    parsed_fields = [f"{_row_sql(feed, depth, whole=is_target)} AS row"]
    if depth + 1 < len(feed.levels):
        key = feed.levels[depth + 1].nested_in
        index = f"index{depth + 1}"
        child = _read(feed, tables, depth + 1, f"{path} || '.{key}[' || {index} || ']'")
        children = f"coalesce(node{depth}.`{key}`, array())"
        parsed_fields.append(
            f"transform({children}, (node{depth + 1}, {index}) -> {child}) AS children"
        )

    results = [f"{_rejection_reason_sql(feed, depth, path)} AS reason"]
    rows = {
        table.table: f"flatten({parsed}.children.{table.table})"
        for child_depth in range(depth + 1, len(feed.levels))
        for table in (
            feed.levels[child_depth],
            *_declared_child_tables(feed, child_depth),
        )
    }
    rows[spec.table] = f"array({parsed}.row)"
    rows |= {
        table.table: _declared_rows_sql(feed, table, depth)
        for table in _declared_child_tables(feed, depth)
    }
    results += [
        f"{rows[table.table]} AS {table.table}"
        for table in tables
        if table.table in rows
    ]
    return J.let(
        parsed, f"struct({', '.join(parsed_fields)})", f"struct({', '.join(results)})"
    )


def parse_documents(documents: DataFrame, feed: Feed, tables: Targets) -> DataFrame:
    """Validate the VARIANT column `document` and parse it into rows for the given tables.

    Adds `reason`, which is NULL unless the document is rejected, and one column per table, named
    after it, with an array of its rows. Validation always covers all of the feed's levels.
    """
    parse_sql = J.let(
        "node0",
        f"try_cast(document AS {build_document_schema(feed)})",
        _read(feed, tables),
    )
    # Unlike a projection, a generator is never duplicated into later filters by predicate pushdown.
    return documents.selectExpr("*", f"inline(array({parse_sql}))")


def with_location_details(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the name and address for each row's `location_id`, or NULL if it has no match."""
    location_details = locations.selectExpr(
        "external_id AS location_id",
        "name AS restaurant_name",
        "address AS restaurant_address",
    )
    return df.join(location_details, "location_id", "left")


def extract_table_rows(
    parsed_documents: DataFrame,
    spec: LoadSpec | DeclaredTable,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Extract one table's rows from valid documents, in schema order followed by lineage columns.

    Without `locations`, the location name and address columns are omitted.
    """
    df = parsed_documents.filter("reason IS NULL").selectExpr(
        f"inline({spec.table})",
        "location_id AS restaurant_external_id",
        *LINEAGE_COLUMNS,
    )
    if spec.has_location and locations is not None:
        df = with_location_details(df, locations)
    available = set(df.columns)
    return df.selectExpr(
        *[name for name in spec.schema.names if name in available], *LINEAGE_COLUMNS
    )

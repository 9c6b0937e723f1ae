"""Incrementally update the line-item mart, by far the largest, to avoid a full rebuild.

The mart is a plain join, so it is append-only as long as the raw tables are. Each commit records
the raw table versions it was built from, and the next update appends what has been loaded since.
If rows were removed or the rules changed in the meantime, the mart is rebuilt. The stored history
is assumed to be immutable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.feeds import ORDERS, SELECTIONS, LoadSpec
from tillhouse.functions.business import belongs_to_brand
from tillhouse.marts import sales
from tillhouse.operators.joins import semi_join
from tillhouse.plans.growth import (
    TableIncrement,
    get_increments_since,
    build_commit_token,
    union_with_history,
)
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sinks.table import Table, Version
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import Tables

MART = "ticket_items"


def _append_or_rebuild(
    target: Table,
    sources: Sequence[Table],
    rules: Rules,
    build_full: Callable[..., DataFrame],
    build_incremental: Callable[..., DataFrame],
) -> None:
    """Update `target` incrementally if possible, otherwise rebuild it.

    `build_incremental` takes each source's `TableIncrement`; `build_full` takes their versions.
    Both read exactly the versions in the commit token, so a concurrent load is never partly read.
    """
    versions = [source.current() for source in sources]
    token = build_commit_token(versions, rules)
    if target.ends_with(token):
        target.published().announce()
    elif increments := get_increments_since(target, versions, rules):
        target.append(build_incremental(*increments), token)
    else:
        target.draft(build_full(*versions), token=token).commit()


def _build_all_items(
    stored: Tables, rules: Rules, lines: Version | None, orders: Version | None
) -> DataFrame:
    selections = union_with_history(stored, SELECTIONS, lines and lines.read())
    return sales.ticket_items(
        selections, union_with_history(stored, ORDERS, orders and orders.read()), rules
    )


def _build_new_items(
    stored: Tables,
    rules: Rules,
    scratch: str,
    lines: TableIncrement,
    orders: TableIncrement,
) -> DataFrame:
    """Join new line items to all rows of their order, and existing line items to new order rows."""

    def get_affected_rows(
        spec: LoadSpec, source: TableIncrement, other: TableIncrement
    ) -> DataFrame:
        # Few rows match, so find their IDs first to avoid shuffling the other history columns.
        existing = union_with_history(stored, spec, source.before)
        order_ids = semi_join(
            existing.select("order_id"), other.added.select("order_id").dropna()
        )
        return semi_join(existing, materialize(order_ids.distinct(), scratch))

    new_orders = orders.added.selectExpr(*ORDERS.schema.names)
    parent_orders = new_orders.unionByName(get_affected_rows(ORDERS, orders, lines))
    rejoined_items = sales.ticket_items(
        get_affected_rows(SELECTIONS, lines, orders), new_orders, rules
    )
    return sales.ticket_items(lines.added, parent_orders, rules).union(rejoined_items)


def update_ticket_items(
    stored: Tables, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Update the mart and its brand copy to match a rebuild from `stored` and the raw tables."""
    mart = warehouse.mart(MART)
    with scratch_folder(warehouse.spark) as scratch:
        _append_or_rebuild(
            mart,
            [warehouse.raw(SELECTIONS), warehouse.raw(ORDERS)],
            rules,
            partial(_build_all_items, stored, rules),
            partial(_build_new_items, stored, rules, scratch),
        )

    brand_filter = belongs_to_brand("business_name", rules)
    _append_or_rebuild(
        warehouse.brand_mart(MART),
        [mart],
        rules,
        lambda version: version.read().filter(brand_filter),
        lambda increment: increment.added.filter(brand_filter),
    )

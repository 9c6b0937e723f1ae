"""Serve published marts to SQL users through the catalog or by exporting them to a database.

A warehouse with a namespace updates the marts' catalog entries automatically on every commit.
"""

from __future__ import annotations

from tillhouse.feeds import ORDERS, SELECTIONS, LoadSpec
from tillhouse.marts.publish import TICKET_ITEMS_VIEW
from tillhouse.rules import Rules
from tillhouse.sinks.catalog import build_select_sql
from tillhouse.sinks.database import Database
from tillhouse.sinks.warehouse import Warehouse, loaded_view_name
from tillhouse.sources.tables import TableFolder

_TICKET_ITEMS_SQL = """
SELECT
    line.selection_id AS ticket_item_id,
    line.order_id AS ticket_id,
    orders.restaurant_external_id AS business_id,
    orders.restaurant_name AS business_name,
    orders.restaurant_address AS business_address,
    line.display_name AS item_name,
    line.price AS item_price,
    line.tax AS item_tax_amount,
    line.price + line.tax AS item_total_amount,
    line.quantity AS item_quantity,
    orders.opened_date + INTERVAL {offset:d} HOURS AS ticket_opened_date,
    orders.paid_date + INTERVAL {offset:d} HOURS AS ticket_paid_date,
    orders.closed_date + INTERVAL {offset:d} HOURS AS ticket_closed_date
FROM ({selections}) AS line JOIN ({orders}) AS orders ON line.order_id = orders.order_id
WHERE NOT orders.deleted AND NOT orders.created_in_test_mode AND orders.void_date IS NULL
"""


def create_ticket_items_view(
    history: TableFolder, warehouse: Warehouse, rules: Rules
) -> None:
    """Create the persistent line-item view, which reflects the raw tables at query time."""
    namespace = warehouse.namespace

    def prepare_source_sql(spec: LoadSpec) -> str:
        if version := warehouse.raw(spec).current():
            version.announce()
        else:
            namespace.define(
                loaded_view_name(spec), build_select_sql(None, spec.schema)
            )
        history_sql = build_select_sql(history.address(spec.table), spec.schema)
        return f"{history_sql} UNION ALL SELECT * FROM {namespace.full_name(loaded_view_name(spec))}"

    inputs = {
        "selections": prepare_source_sql(SELECTIONS),
        "orders": prepare_source_sql(ORDERS),
    }
    namespace.define(
        TICKET_ITEMS_VIEW,
        _TICKET_ITEMS_SQL.format(offset=rules.local_offset_hours, **inputs),
    )


def register_marts(warehouse: Warehouse) -> None:
    """Register all published marts and brand copies without a rebuild, e.g. in a new catalog."""
    for brand in (False, True):
        for table in warehouse.marts(brand).values():
            table.published().announce()


def export_marts(warehouse: Warehouse, database: Database, brand: bool = False) -> None:
    """Overwrite a table in `database` with each built-in or user-defined mart, or its brand copy."""
    for name, table in warehouse.marts(brand).items():
        database.replace(table.read(), name)

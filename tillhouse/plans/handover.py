"""Exactly-once delivery of committed batches to external sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.feeds import DeclaredTable, Feed, LoadSpec
from tillhouse.operators.joins import anti_join
from tillhouse.sinks.database import Database
from tillhouse.sinks.table import Version, distinct_days
from tillhouse.sinks.warehouse import Warehouse

# Called with a table name, its rows and a delivery ID. Must be idempotent, ignoring redeliveries.
Receiver = Callable[[str, DataFrame, str], None]


def deliver_new_batches(
    warehouse: Warehouse,
    feed: Feed,
    tables: Sequence[LoadSpec | DeclaredTable],
    sink_name: str,
    receiver: Receiver,
) -> None:
    """Pass the loaded batches not yet sent to `sink_name` to `receiver` as a single delivery.

    Each delivery is recorded in an outbox table before it is sent, and the latest one is always
    replayed, so an interruption loses no data. A later attempt at a batch is a new delivery; the
    earlier one is not retracted.
    """
    log = warehouse.batch_log(feed)
    outbox = warehouse.control(f"{feed.name}_sent_to_{sink_name}")

    def send(delivery: Version) -> None:
        batches = delivery.read().filter(f"parcel = '{delivery.token}'")
        days = distinct_days(batches, "extract_date")
        for spec in tables:
            if raw := warehouse.raw(spec).current():
                df = raw.read(days).join(batches, "batch_id", "left_semi")
                receiver(spec.table, df.select(*spec.schema.names), delivery.token)

    if not log.exists():
        return
    pending = (
        log.read()
        .filter("failure IS NULL")
        .select("batch_id", "attempt", "extract_date")
    )
    if last_delivery := outbox.current():
        send(last_delivery)
        pending = anti_join(pending, last_delivery.read().select("batch_id", "attempt"))
    if not pending.isEmpty():
        delivery_id = uuid4().hex
        send(
            outbox.append(
                pending.selectExpr("*", f"'{delivery_id}' AS parcel"), delivery_id
            )
        )


def copy_loads_to_database(
    warehouse: Warehouse, feed: Feed, database: Database
) -> None:
    """Append each loaded batch to the database's raw tables exactly once, creating missing tables."""

    def append(table: str, df: DataFrame, delivery_id: str) -> None:
        database.create_like(df, table)
        database.append(df, table, once=delivery_id)

    deliver_new_batches(warehouse, feed, feed.tables, "database", append)

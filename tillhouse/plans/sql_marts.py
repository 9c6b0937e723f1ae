"""User-defined marts written as Spark SQL files.

Each file contains one query and is named after the mart it builds. It declares its dependencies in
a comment, and may use the run date as a parameter:

    -- depends_on: tickets_summarized
    SELECT * FROM tickets_summarized WHERE business_date = :run_date
"""

from __future__ import annotations

from collections.abc import Container, Iterable
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame

from tillhouse.marts.publish import MART_INPUTS, MartPublisher
from tillhouse.sql_files import SqlFile

EXAMPLE_MARTS = resources.files(__package__) / "example_marts"
MARGIN_MARTS = resources.files(__package__) / "margin_marts"

# Maps each built-in mart to its publish method and its upstream marts.
_BUILT_IN_MARTS = {
    "tickets": (MartPublisher.tickets, ()),
    "ticket_items": (MartPublisher.ticket_items, ()),
    "current_ticket_items": (MartPublisher.current_ticket_items, ()),
    "staff_time_entry": (MartPublisher.staff_time_entry, ()),
    "tickets_summarized": (MartPublisher.tickets_summarized, ("tickets",)),
    "staff_shift_summarized": (
        MartPublisher.staff_shift_summarized,
        ("staff_time_entry",),
    ),
}


def resolve_build_order(marts: Iterable[SqlFile]) -> list[str]:
    """Topologically sort the marts and their dependencies. Raises on invalid names or cycles."""
    sql_marts = {mart.name: mart for mart in marts}
    dependencies = {name: mart.depends_on for name, mart in sql_marts.items()}
    for mart in sql_marts.values():
        if (
            mart.name in _BUILT_IN_MARTS
            or mart.name in MART_INPUTS
            or not mart.name.isidentifier()
        ):
            raise ValueError(f"{mart.name!r} cannot be the name of a SQL mart")
        for name in mart.depends_on:
            if name in _BUILT_IN_MARTS:
                dependencies[name] = _BUILT_IN_MARTS[name][1]
            elif name not in sql_marts and name not in MART_INPUTS:
                raise ValueError(
                    f"{mart.name} depends on {name}, which is no mart or raw table"
                )
    return list(TopologicalSorter(dependencies).static_order())


def run_sql_marts(
    publisher: MartPublisher,
    marts: Iterable[SqlFile],
    reuse_published: Container[str] = (),
) -> dict[str, DataFrame]:
    """Rebuild the SQL marts in dependency order and return the published tables by name.

    Upstream built-in marts are rebuilt too, unless they are in `reuse_published` and already
    exist. The run date is bound as a parameter, never interpolated into the SQL. A mart with a
    `business_name` column also gets a brand copy.
    """
    warehouse = publisher.warehouse
    sql_marts = {mart.name: mart for mart in marts}
    for name in resolve_build_order(sql_marts.values()):
        if name in MART_INPUTS:
            publisher.tables[name].createOrReplaceTempView(name)
            continue
        table = warehouse.mart(name)
        if name in sql_marts:
            df = warehouse.spark.sql(
                sql_marts[name].text, {"run_date": publisher.run_date}
            )
            table.replace(df)
            if "business_name" in df.columns:
                publisher.brand_copy(name)
        elif not (name in reuse_published and table.exists()):
            publish, _ = _BUILT_IN_MARTS[name]
            publish(publisher)
        table.read().createOrReplaceTempView(name)
    return {name: warehouse.mart(name).read() for name in sql_marts}

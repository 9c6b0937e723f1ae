"""Current view of the input tables: stored history plus incrementally loaded data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillhouse.feeds import ALL_FEEDS, RAW_TABLES
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import Tables

_SPECS = {spec.table: spec for spec in RAW_TABLES}
_FEEDS = {feed.response_table: feed for feed in ALL_FEEDS}


@dataclass(frozen=True)
class WorkingTables:
    """A view of `stored` that unions each raw table with the rows loaded into `warehouse`.

    Historical data is read in place and is never copied or modified. If `landing` is set,
    response tables are read from the landing zone.
    """

    stored: Tables
    warehouse: Warehouse
    landing: LandingZone | None = None
    pinned: Mapping[str, DataFrame] = field(default_factory=dict)

    def pin(self, names: Iterable[str]) -> WorkingTables:
        """Snapshot the given tables so that reads are consistent and files are listed once."""
        return replace(self, pinned={name: self[name] for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.pinned:
            return self.pinned[name]
        if self.landing and name in _FEEDS:
            return self.landing.responses(_FEEDS[name])
        stored_df = self.stored[name]
        if name in _SPECS and (snapshot := self.warehouse.raw(_SPECS[name]).current()):
            return stored_df.unionByName(snapshot.read().selectExpr(*stored_df.columns))
        return stored_df

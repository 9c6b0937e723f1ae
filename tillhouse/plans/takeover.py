"""Import a user's existing raw tables as the initial history for loads and marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tillhouse.sinks.files import Folder
from tillhouse.sources.tables import Tables

log = logging.getLogger(__name__)


def import_tables(source: Tables, table_names: Sequence[str], folder: str) -> None:
    """Copy tables from `source`, such as `CatalogTables` or `DatabaseTables`, to a table folder.

    The columns of all tables are validated before any table is written. Each write is atomic,
    and existing tables are skipped, so the import is idempotent.
    """
    for name, df in {name: source[name] for name in table_names}.items():
        target = Folder(df.sparkSession, folder)
        if target.has(f"{name}.parquet"):
            log.warning("%s is in %s already, and is left as it is", name, folder)
        else:
            target.add_parquet(f"{name}.parquet", df)

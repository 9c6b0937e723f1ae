"""Helpers for incrementally updating a mart while its sources remain append-only.

Each commit to the mart records the source versions it was built from.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.feeds import LoadSpec
from tillhouse.rules import Rules
from tillhouse.sinks.table import Table, Version
from tillhouse.sources.tables import Tables


class TableIncrement(NamedTuple):
    """A table's rows, split into those present at an earlier version and those appended since."""

    before: DataFrame
    added: DataFrame


def _get_increment(now: Version, since: int) -> TableIncrement | None:
    """Return the increment from version `since` (0 means empty), or None if data was removed."""
    before = set(now.table.version(since).folders if since else ())
    after = set(now.folders)
    if not before <= after:
        return None
    return TableIncrement(
        *(
            replace(now, folders=sorted(folders)).read()
            for folders in (before, after - before)
        )
    )


def build_commit_token(versions: Sequence[Version | None], rules: Rules) -> str:
    """Serialize the rules and source version numbers into a commit token."""
    return json.dumps(
        [repr(rules), [version.number if version else 0 for version in versions]]
    )


def get_increments_since(
    target: Table, versions: Sequence[Version | None], rules: Rules
) -> list[TableIncrement] | None:
    """Return each source's increment since `target` last committed, or None if it needs a rebuild."""
    current = target.current()
    if not (current and current.token and all(versions)):
        return None
    previous_rules, previous_versions = json.loads(current.token)
    increments = list(map(_get_increment, versions, previous_versions))
    return increments if previous_rules == repr(rules) and all(increments) else None


def union_with_history(
    stored: Tables, spec: LoadSpec, loaded: DataFrame | None
) -> DataFrame:
    """Union a raw table's stored history with the `loaded` rows, if any."""
    history = stored[spec.table]
    return (
        history
        if loaded is None
        else history.unionByName(loaded.selectExpr(*history.columns))
    )

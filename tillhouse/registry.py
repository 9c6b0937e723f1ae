"""The named queries: every public function in a package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# A query takes a session and a folder of tables.
Query = Callable[[SparkSession, str], DataFrame]

# The queries of these packages also take published marts in place of the folder.
REPORTING_PACKAGES = ("audits", "reports", "models")
PACKAGES = ("sources", "sinks", "plans", "marts", *REPORTING_PACKAGES, "streaming")


def discover_queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """The queries of the given packages by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Load SQL files that declare their dependencies in a `-- depends_on:` comment.

Users write Spark SQL files to add marts. Each package's `sql` directory instead holds DuckDB
reference implementations of that package's queries, which the tests compare results against.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable


@dataclass(frozen=True)
class SqlFile:
    """A named SQL query and the names of the queries and tables it depends on."""

    name: str
    text: str
    depends_on: tuple[str, ...]

    @classmethod
    def read(cls, file: Traversable) -> SqlFile:
        """Read one `.sql` file."""
        text = file.read_text(encoding="utf-8")
        dependencies = " ".join(
            re.findall(r"^--\s*depends_on:(.*)$", text, re.MULTILINE)
        )
        return cls(
            file.name.removesuffix(".sql"),
            text,
            tuple(re.findall(r"\w+", dependencies)),
        )

    @classmethod
    def read_all(cls, directory: Traversable) -> list[SqlFile]:
        """Read every `.sql` file in a directory."""
        files = sorted(directory.iterdir(), key=lambda file: file.name)
        return [cls.read(file) for file in files if file.name.endswith(".sql")]


@cache
def duckdb_definitions() -> dict[str, SqlFile]:
    """Return the DuckDB reference queries from all packages, keyed by name."""
    sql_dirs = [package / "sql" for package in resources.files(__package__).iterdir()]
    files = [
        file
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in SqlFile.read_all(sql_dir)
    ]
    return {file.name: file for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = duckdb_definitions()[name].depends_on
    return list(
        dict.fromkeys(
            n for dep in direct_deps for n in (*_resolve_dependencies(dep), dep)
        )
    )


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained DuckDB query for `name` over views of the input tables."""
    ctes = [
        f"{n} AS (\n{duckdb_definitions()[n].text})"
        for n in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

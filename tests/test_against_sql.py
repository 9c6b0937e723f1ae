"""Test each query against its DuckDB reference SQL, where one exists."""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.support import assert_tables_equal, run_duckdb_query, write_input_tables
from tillhouse.registry import REPORTING_PACKAGES, discover_queries
from tillhouse.sql_files import duckdb_definitions

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in duckdb_definitions()]
ESTIMATE_QUERIES = [
    name
    for name in discover_queries(REPORTING_PACKAGES)
    if name not in QUERIES_WITH_SQL
]


def canonicalize_json(text: str) -> str:
    """Return canonical JSON with sorted keys and numbers represented as exact fractions."""
    parsed = json.loads(text, parse_float=Fraction, parse_int=Fraction)
    return json.dumps(parsed, default=repr, sort_keys=True)


def normalize_result(result: pa.Table) -> pa.Table:
    """Drop the free-text `reason` column if present; otherwise canonicalize any `payload` JSON."""
    if "reason" in result.column_names:
        assert result["reason"].null_count == 0
        return result.drop_columns("reason")
    if "payload" in result.column_names:
        payloads = [canonicalize_json(text) for text in result["payload"].to_pylist()]
        return result.drop_columns("payload").append_column(
            "payload", pa.array(payloads, pa.string())
        )
    return result


@pytest.fixture(scope="module", params=["sf0.01", "odd", "random", "empty"])
def folder(request, data_root, random_dir, tmp_path_factory) -> str:
    if request.param == "random":
        return random_dir
    if request.param == "empty":
        return write_input_tables(tmp_path_factory.mktemp("empty"))
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("the copy of the tables with odd rows is not there")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected queries, run concurrently as small jobs are latency-bound."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    tests = [item for item in module_items if "results" in item.fixturenames]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    assert_tables_equal(
        normalize_result(results[name].result()),
        normalize_result(run_duckdb_query(folder, name)),
    )


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert QUERIES[name](spark, write_input_tables(tmp_path)).collect() == []

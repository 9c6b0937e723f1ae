"""Helpers for comparing results and building small test inputs. All rows built here are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.sql_files import build_duckdb_sql

_response_ids = count(1)


def run_duckdb_query(
    data_dir: str | Path, name: str, query: str = "FROM result"
) -> pa.Table:
    """Run `query` on the result of the DuckDB statement `name` over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(
            f"WITH result AS ({build_duckdb_sql(name)}) {query}"
        ).to_arrow_table()


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dicts."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floating-point values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def values(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in collect_dicts(table)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.schema.names == expected.schema.names
    actual_rows = values(actual)
    expected_rows = values(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), (left, right)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


class JobMetrics(NamedTuple):
    """The number of Spark stages executed and rows read from files during an action."""

    stages: int
    rows_read: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` and return its job metrics across all threads and sessions."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    input_counts = [
        stage.inputRecords() for stage in stages if stage.numCompleteTasks()
    ]
    return JobMetrics(len(input_counts), sum(input_counts))


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows, coercing dates, timestamps and decimals to the schema."""
    schema = schemas.TABLES[name]
    typed_rows = [
        {k: _coerce_value(v, schema[k].dataType) for k, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def write_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


LOCATION = {
    "external_id": "north",
    "name_simple": "north",
    "name": "Corner Mart",
    "address": "1 A St",
}

_LOCATION_FIELDS = {
    "restaurant_external_id": LOCATION["external_id"],
    "restaurant_name": LOCATION["name"],
    "restaurant_address": LOCATION["address"],
}


def order(
    order_id: str | None, opened_date: str | None = "2024-09-02 19:00", **overrides
) -> dict:
    """Build a valid order row, opened at noon local time by default."""
    flags = {"deleted": False, "created_in_test_mode": False}
    return {
        "order_id": order_id,
        "opened_date": opened_date,
        **flags,
        **_LOCATION_FIELDS,
        **overrides,
    }


def check(
    check_id: str | None, order_id: str | None, total: object = 10, **overrides
) -> dict:
    """Build an order check row."""
    return {
        "check_id": check_id,
        "order_id": order_id,
        "total_amount": total,
        **overrides,
    }


def make_time_entry(entry_id: str | None, **overrides) -> dict:
    """Build a non-deleted time entry row from 09:00 to 15:00 local time."""
    return {
        "time_entry_id": entry_id,
        "employee_id": "ann",
        "business_date": "2024-09-02",
        "in_date": "2024-09-02 16:00",
        "out_date": "2024-09-02 22:00",
        "regular_hours": 6,
        "hourly_wage": 10,
        "deleted": False,
        **_LOCATION_FIELDS,
        **overrides,
    }


def make_response(batch_id: int, body: object, **overrides) -> dict:
    """Build an API response row, serializing `body` as JSON unless it is a string or None."""
    return {
        "response_id": next(_response_ids),
        "batch_id": batch_id,
        "location_id": LOCATION["external_id"],
        "extract_date": "2025-11-03",
        "attempt": 1,
        "status": 200,
        "fetched_at": "2025-11-04 07:00",
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_pages(batch_id: int, *bodies: object, **overrides) -> list[dict]:
    """Build the responses for one attempt at a paginated batch, numbering pages from 1."""
    return [
        make_response(batch_id, body, page=n, **overrides)
        for n, body in enumerate(bodies, 1)
    ]


def make_order_document(guid: str | None, *totals: object, **overrides) -> dict:
    """Build a valid order document with one single-item check per total."""
    checks = [
        {
            "guid": f"{guid}-{n}",
            "totalAmount": total,
            "selections": [{"guid": f"{guid}-{n}-line"}],
        }
        for n, total in enumerate(totals)
    ]
    return {
        "guid": guid,
        "deleted": False,
        "createdInTestMode": False,
        "openedDate": "2025-11-03T19:00:00.000+0000",
        "checks": checks,
        **overrides,
    }

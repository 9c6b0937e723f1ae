"""Column profiles and control totals for reconciling tables with their source system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import Tables


def _column_stats_sql(column: StructField) -> str:
    quoted_name = f"`{column.name}`"
    total_sql = "NULL"
    timestamp_sql = "NULL"
    match column.dataType:
        case StringType():
            total_sql = f"zeroifnull(sum(octet_length({quoted_name})))"
        case BooleanType():
            total_sql = f"count_if({quoted_name})"
        case NumericType():
            total_sql = f"zeroifnull(sum(cast({quoted_name} AS decimal(28, 4))))"
        case _:
            timestamp_sql = quoted_name
    return f"""struct('{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count({quoted_name}) AS null_count, cast({total_sql} AS decimal(38, 4)) AS control_total,
        cast(min({timestamp_sql}) AS timestamp_ntz) AS earliest,
        cast(max({timestamp_sql}) AS timestamp_ntz) AS latest)"""


def profile_columns(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return row and null counts per table and column, scanning each table once.

    `control_total` is the sum for numeric columns, the count of true values for booleans and the
    total byte length for strings. Dates and timestamps report `earliest` and `latest` instead.
    """

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        stats = df.selectExpr(
            f"array({', '.join(map(_column_stats_sql, df.schema))}) AS figures"
        )
        return stats.selectExpr(f"'{name}' AS table_name", "inline(figures)")

    return union_all(map(profile_table, table_names))

"""Deduplication and validity ranges for record versions in append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order_by` columns of each key's greatest row, ordered by `order_by`.

    NULL sorts lowest, false sorts before true and strings sort by code point. Partial aggregation
    runs before the shuffle, so a hot key shuffles only one row per task.
    """
    max_struct = expr(f"max(struct({', '.join(order_by)})) AS winner")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "winner.*")


def get_latest_versions(
    df: DataFrame, key: str, tie_breakers: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently modified row for each non-null `key`.

    The result has the key, `modified_date` and the `tie_breakers` columns, which resolve equal
    timestamps. They default to all other columns in table order, so the result does not depend on
    arrival order.
    """
    columns = df.columns
    if tie_breakers is None:
        tie_breakers = [name for name in columns if name not in (key, "modified_date")]
    valid_df = df.filter(col(key).isNotNull())
    latest_df = greatest_per_key(valid_df, [key], ["modified_date", *tie_breakers])
    output_cols = set(latest_df.columns)
    return latest_df.selectExpr(*[name for name in columns if name in output_cols])


def build_validity_ranges(
    snapshots: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse daily snapshots into SCD Type 2 versions with `valid_from` and `valid_to`.

    A version starts when any of `tracked_cols` differs from the previous snapshot; `valid_to` is
    exclusive. The input must have at most one row per key and date, which bounds the window size.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = struct(*tracked_cols)
    flagged = snapshots.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(window))
    )
    return flagged.filter("changed").select(
        *keys,
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
        *tracked_cols,
    )

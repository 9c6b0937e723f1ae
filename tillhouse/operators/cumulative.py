"""Running totals and ranks over groups that may be too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from tillhouse.operators.joins import lookup


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_col` per key by the integer `order_col`.

    Sums are computed within blocks of `order_col` values and then across block totals, so a long
    series is distributed over many tasks. `keys` and `order_col` must be non-null, and `df` is
    read twice.
    """
    blocked = df.withColumn("_block", floor(col(order_col) / block_size))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_total"))
        .select(*keys, "_block", F.sum("_total").over(preceding).alias("_carried"))
    )
    sum_in_block = F.sum(value_col).over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    return (
        blocked.join(block_offsets, [*keys, "_block"])
        .withColumn(output_col, zeroifnull("_carried") + zeroifnull(sum_in_block))
        .select(*df.columns, output_col)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the rank per key by descending integer `score`, as in SQL `RANK()`.

    Rows are counted per score, and a running total of the counts is joined back.
    """
    scored = df.withColumn("_step", -score)
    counts = scored.groupBy(*keys, "_step").count()
    ranks = running_total(counts, keys, "_step", "count", "_reached").selectExpr(
        *keys, "_step", f"int(_reached - count + 1) AS {output_col}"
    )
    return lookup(scored, ranks, [*keys, "_step"]).select(*df.columns, output_col)

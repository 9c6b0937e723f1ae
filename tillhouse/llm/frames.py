"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64, zeroifnull

from tillhouse.sinks.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def left_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left-join `right_df` to `left_df` using null-safe equality.

    `on` maps the join key columns of `right_df` to expressions over `left_df`. The other columns
    of `right_df` are added, replacing any existing columns of the same name.
    """
    left_aliases = {name: f"_{uuid4().hex}" for name in on}
    right_aliases = {name: f"_{uuid4().hex}" for name in right_df.columns}
    keyed_df = left_df.withColumns(
        {left_aliases[name]: key for name, key in on.items()}
    )
    conditions = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name])) for name in on
    ]
    return (
        keyed_df.join(right_df.toDF(*right_aliases.values()), conditions, "left")
        .withColumns(
            {
                name: col(right_aliases[name])
                for name in right_df.columns
                if name not in on
            }
        )
        .drop(*left_aliases.values(), *right_aliases.values())
    )


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column `name`, the exclusive prefix sum of `value` by `order` in each `within` group.

    Rows are range-partitioned so that a large group spans many tasks. Each partition is summed
    independently, then offset by the group's totals from the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy(*within).orderBy("_range")
    preceding_rows = preceding.partitionBy(*within, "_range").orderBy(*order)
    partition_offsets = (
        partitioned_df.groupBy(*within, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            *within,
            "_range",
            F.sum("_total").over(preceding_partitions).alias("_carried"),
        )
    )
    local_sums = partitioned_df.withColumn(name, F.sum(value).over(preceding_rows))
    return left_join_null_safe(
        local_sums, partition_offsets, {key: col(key) for key in [*within, "_range"]}
    ).select(*df.columns, (zeroifnull("_carried") + zeroifnull(name)).alias(name))


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Deterministically sample at most `size` rows by taking the lowest hashes of `key`.

    A pre-filter limits the final sort to about twice `size` rows, regardless of input size.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *df.columns)
        .limit(size)
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each job's shuffle files as soon as the job ends."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)

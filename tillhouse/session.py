"""Default Spark configuration required by the jobs, and SparkSession utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole body.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # An order page can reach 0.5 MB, so the default batch of 4,096 rows would take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Limit Arrow batches sent to Python workers to about this many bytes, regardless of row size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 10**6),
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams never drop late rows, so state is unbounded and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SESSION_DEFAULTS` without overriding values that are already set."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df`. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

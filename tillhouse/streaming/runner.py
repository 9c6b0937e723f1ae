"""Run streaming queries that merge micro-batches into published tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sinks.scratch import scratch_folder
from tillhouse.sinks.warehouse import Warehouse

# Merges one micro-batch. Also receives an idempotency token that is stable across replays.
MergeFn = Callable[[DataFrame, str], None]


def start_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge: MergeFn,
    every: str | None = None,
    staged: bool = True,
) -> StreamingQuery:
    """Run `merge` on each micro-batch of `updates`, resuming from the checkpoint for `name`.

    The query stops after processing all available data, unless `every` sets a trigger interval
    such as '1 minute'. Micro-batches can be replayed after a failure, so `merge` must be
    idempotent.

    If `staged` is true, each micro-batch is first written to a scratch directory. State is then
    updated exactly once no matter how often `merge` reads the rows, and `merge` runs as a batch
    job with adaptive query execution.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        token = f"stream {query_id}, increment {batch_id}"
        if not staged:
            return merge(batch_df, token)
        with scratch_folder(spark) as scratch:
            batch_df.write.parquet(f"{scratch}/increment")
            return merge(
                spark.read.schema(batch_df.schema).parquet(f"{scratch}/increment"),
                token,
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(streams)
        while running:
            running = [stream for stream in running if not stream.awaitTermination(1)]
    finally:
        for stream in streams:
            stream.stop()

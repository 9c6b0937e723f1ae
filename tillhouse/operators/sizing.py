"""Repartitioning by uncompressed size for rows with large text columns.

Spark sizes partitions by compressed bytes, but a sort holds its rows uncompressed, and text such
as JSON is many times larger in that form.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

BYTES_PER_PART = 24 * 2**20

# Estimated row size, excluding the text column.
_ROW_BYTES = 256

# Sizes are aggregated into this many hash buckets, which bounds the rows collected to the driver.
_BUCKETS = 2**16


def repartition_by_length(
    df: DataFrame,
    key: str,
    text: str,
    split_by: Sequence[str] = (),
    min_partitions: int = 1,
) -> DataFrame:
    """Repartition `df` to about `BYTES_PER_PART` of column `text` per partition, up to twice that.

    Rows with the same `key` stay in one partition regardless of size. With `split_by`, an oversized
    key is spread across partitions by a hash of those columns. `df` is evaluated twice.
    """
    spark = df.sparkSession
    bucketed = df.withColumn("_bucket", pmod(xxhash64(key), lit(_BUCKETS)))
    row_bytes = zeroifnull(octet_length(text)).cast("long") + _ROW_BYTES
    sizes = bucketed.groupBy("_bucket").agg(F.sum(row_bytes).alias("_bytes")).toArrow()
    if not sizes.num_rows:
        return df

    # Assign each bucket, or split of a bucket, to a partition by its cumulative start offset.
    sizes = sizes.sort_by("_bucket")
    ends = pc.cumulative_sum(sizes["_bytes"])
    offsets = spark.createDataFrame(sizes.append_column("_end", ends))
    total_bytes = ends[-1].as_py()
    num_partitions = max(
        ceil(total_bytes / BYTES_PER_PART),
        spark.sparkContext.defaultParallelism,
        min_partitions,
    )
    start = col("_end") - col("_bytes")
    if split_by:
        num_splits = F.ceil(col("_bytes") / BYTES_PER_PART)
        start += pmod(xxhash64(*split_by), num_splits) / num_splits * col("_bytes")
    return (
        bucketed.join(broadcast(offsets), "_bucket", "left")
        .repartitionById(
            num_partitions,
            zeroifnull((start / total_bytes * num_partitions).cast("int")),
        )
        .select(*df.columns)
    )

"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A result used by several steps is written once. Unlike cached blocks, it survives executor loss,
and downstream steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sinks.files import Folder, TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a new checkpoint subdirectory. Use it in a `with` block for automatic cleanup."""
    return Folder(spark, get_checkpoint_dir(spark)).new_subfolder("tillhouse")


def materialize(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Without `base_dir`, the files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{base_dir or scratch_folder(spark).until_exit()}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

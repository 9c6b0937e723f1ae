"""Utilities for running this package's Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import tillhouse
from tillhouse.llm.arrays import slice_by_size
from tillhouse.session import apply_defaults
from tillhouse.sinks.files import Folder
from tillhouse.sinks.scratch import scratch_folder

# Approximate bytes of text passed to a function per call, regardless of Spark's batch size.
_SLICE_BYTES = 8 * 2**20

_ARCHIVE_NAME = "tillhouse.zip"
_upload_lock = Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on all executors, including those added later."""
    package_dir = Path(tillhouse.__file__).parent
    with _upload_lock:
        is_uploaded = any(
            file.endswith(f"/{_ARCHIVE_NAME}") for file in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it was already submitted as an archive.
        if package_dir.is_dir() and not is_uploaded:
            _upload_package(spark, package_dir)
    return apply_defaults(spark)


def _upload_package(spark: SparkSession, package_dir: Path) -> None:
    with zipfile.ZipFile(archive := io.BytesIO(), "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark).until_exit())
    folder.add_bytes(_ARCHIVE_NAME, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.address()}/{_ARCHIVE_NAME}")


def release_memory() -> None:
    """Release unused memory to the OS, so reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of `text_bytes()` as an Arrow UDF.

    `func` is usually a method of a vocabulary or model whose size is independent of the corpus.
    It is broadcast, so each worker deserializes it once and reuses its caches across tasks.
    """
    broadcast_func = prepare(spark).sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        results = pa.concat_arrays(
            [broadcast_func.value(texts[chunk]) for chunk in slices]
        )
        release_memory()
        return results

    # Mark as nondeterministic, or the optimizer repeats the call in every expression that uses it.
    return process_texts.asNondeterministic()(text_bytes())

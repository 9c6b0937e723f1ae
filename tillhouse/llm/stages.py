"""Run a sequence of corpus stages with checkpoints, so an interrupted run can be resumed.

    <stage>-<attempt>/   the stage's output, as plain Parquet
    <stage>.json         manifest with the successful attempt and its row count; written last

A stage that already has a manifest is skipped. Output from an interrupted attempt is never read
or cleaned up.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.settings import read_table
from tillhouse.sinks.files import Folder

# Takes a SparkSession, the previous stage's output documents, and the input tables directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A completed stage's name, input path, output path and output row count."""

    name: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the stages in order on `documents` in `tables`, writing each result to `output_dir`.

    Raises ValueError if `output_dir` contains a stage built from a different input path. Changes to
    table contents or stage code are not detected, so use a new output directory after either.
    """
    folder, results = Folder(spark, output_dir), []
    docs = read_table(spark, tables, "documents")
    source = Folder(spark, tables).address()
    for name, stage in stages:
        manifest_file = f"{name}.json"
        if not folder.has(manifest_file):
            path = f"{folder.address()}/{name}-{uuid4().hex[:8]}"
            stage(spark, docs, tables).write.parquet(path)
            new_result = StageResult(
                name, source, path, spark.read.parquet(path).count()
            )
            folder.add_text(manifest_file, json.dumps(new_result._asdict()))
        result = StageResult(**json.loads(folder.read_text(manifest_file)))
        if result.source != source:
            raise ValueError(
                f"{name} in {output_dir} was made from {result.source}, not {source}"
            )
        results.append(result)
        docs = spark.read.parquet(result.path)
        source = result.path
    return results

"""Tests for atomic table commits and scratch directory configuration."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import values
from tillhouse.sinks.scratch import materialize, scratch_folder, get_checkpoint_dir
from tillhouse.sinks.table import Table, Version

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "day")


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(data, "id string, day date")


def test_uncommitted_and_failed_writes_are_not_visible(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", MONDAY)))
    draft = table.draft(rows(("b", MONDAY)))
    with pytest.raises(PySparkException):
        table.replace(rows(("c", MONDAY)).selectExpr("string(int(id)) AS id", "day"))
    assert values(table.read()) == [("a", MONDAY)]

    snapshot_df = table.read()
    draft.commit()
    assert values(table.read()) == [("b", MONDAY)]
    assert values(snapshot_df) == [("a", MONDAY)]


def test_conflicting_commit_on_same_base_version_fails(table, rows):
    first = table.draft(rows(("a", MONDAY)))
    second = table.draft(rows(("b", MONDAY)))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_replace_with_empty_dataframe_clears_partitions(table, rows):
    table.replace(rows(("a", MONDAY), ("b", TUESDAY), ("c", None)))
    table.replace(rows(), [MONDAY, None])
    assert values(table.read()) == [("b", TUESDAY)]
    *cleared_partitions, empty_write_dir = sorted(
        Path(folder).name for folder in table.unused_folders()
    )
    assert cleared_partitions == [f"day={MONDAY}", "day=__HIVE_DEFAULT_PARTITION__"]
    assert empty_write_dir.startswith("write_id=")
    assert table.replace(rows()).read().dtypes == [("id", "string"), ("day", "date")]


def test_upsert_rewrites_only_partitions_with_matching_keys(table, rows):
    table.replace(rows(("a", MONDAY), (None, MONDAY), ("b", MONDAY), ("c", TUESDAY)))
    unaffected_files = set(table.read([TUESDAY]).inputFiles())
    table.upsert(rows(("a", TUESDAY)), rows(("a", None), (None, None)).select("id"))
    assert values(table.read()) == [("a", TUESDAY), ("b", MONDAY), ("c", TUESDAY)]
    assert unaffected_files < set(table.read().inputFiles())


def test_append_is_idempotent_per_token_and_enforces_schema(table, rows):
    for token in ("first", "first", "second"):
        table.append(rows((token, MONDAY)), token)
    assert values(table.read(), "id") == [("first",), ("second",)]
    with pytest.raises(ValueError):
        table.append(rows().withColumnRenamed("id", "other"))


@pytest.mark.parametrize(("partition_by", "folders"), [("day", 3), (None, 1)])
def test_compaction_preserves_rows_and_token(
    spark, tmp_path, rows, partition_by, folders
):
    table = Table(spark, str(tmp_path), partition_by)
    table.append(rows(("a", MONDAY), ("b", None), ("c", TUESDAY)))
    rows_before = values(table.append(rows(("a", MONDAY), ("d", None)), "last").read())
    Table(spark, table.path).consolidate()
    assert values(table.read()) == rows_before
    assert len(table.published().folders) == folders
    assert table.ends_with("last")
    assert values(table.published().added().read(), "id") == [("a",), ("d",)]


def test_published_returns_latest_committed_version(table, rows):
    for version_number in range(1, 20):
        Version(table, version_number, rows().schema, [], 0, None).commit()
        assert table.published().number == version_number


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark, rows):
    with scratch_folder(spark) as folder:
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert materialize(rows(("a", MONDAY)), folder).count() == 1
    assert not Path(folder).exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("small_input_bytes", [0, 2**20])
def test_writes_one_file_per_small_partition_regardless_of_input_size(
    spark, table, monkeypatch, small_input_bytes
):
    monkeypatch.setattr("tillhouse.sinks.table._SMALL_INPUT_BYTES", small_input_bytes)
    input_df = spark.range(200).selectExpr(
        "id", f"date'{MONDAY}' + int(id % 20) AS day"
    )
    written_df = table.replace(input_df).read()
    assert values(written_df) == values(input_df) and len(written_df.inputFiles()) == 20

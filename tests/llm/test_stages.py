"""Test that an interrupted pipeline resumes after its last completed stage."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import documents, listed
from tillhouse.llm.stages import run_stages


def make_filter_stage(condition: str):
    return lambda spark, docs, tables: docs.filter(condition)


FAILING_STAGE = make_filter_stage("assert_true(doc_id < 3) IS NULL")


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    documents(spark, [(n, "text") for n in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path), f"{tmp_path}/out"


def test_rerun_skips_completed_stages(spark, folders):
    with pytest.raises(PySparkException):
        run_stages(
            spark,
            [("odd", make_filter_stage("doc_id % 2 = 1")), ("late", FAILING_STAGE)],
            *folders,
        )
    results = run_stages(
        spark,
        [("odd", FAILING_STAGE), ("late", make_filter_stage("doc_id > 2"))],
        *folders,
    )
    assert [(result.name, result.rows) for result in results] == [
        ("odd", 3),
        ("late", 2),
    ]
    assert listed(spark.read.parquet(results[-1].path), "doc_id") == [(3,), (5,)]


def test_rejects_checkpoint_from_different_input(spark, folders):
    run_stages(spark, [("all", make_filter_stage("true"))], *folders)
    with pytest.raises(ValueError, match="was made from"):
        run_stages(
            spark,
            [
                ("few", make_filter_stage("doc_id < 2")),
                ("all", make_filter_stage("true")),
            ],
            *folders,
        )


def test_allows_empty_stage_output(spark, folders):
    results = run_stages(
        spark,
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
        *folders,
    )
    assert [result.rows for result in results] == [0, 0]

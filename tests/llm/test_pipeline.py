"""Test each corpus pipeline stage on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.support import (
    WORD_PATTERN,
    documents,
    listed,
    sort_rows,
    reference_repeated_spans,
    reference_simhash,
    reference_component_ids,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, queries, settings
from tillhouse.llm.mixing import plan_mix
from tillhouse.sinks.scratch import materialize


def run_pipeline_stages(spark, docs: DataFrame, data_dir: str) -> list[DataFrame]:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def results(spark, data_dir) -> list[DataFrame]:
    return run_pipeline_stages(
        spark, settings.read_table(spark, data_dir, "documents"), data_dir
    )


def test_drops_low_quality_documents(spark, data_dir, results):
    accepted_df = queries.quality_scores(spark, data_dir).filter("predicted = 1")
    assert listed(results[1]) == listed(
        results[0].join(accepted_df, "doc_id", "left_semi")
    )
    assert results[1].count() < results[0].count()


def test_keeps_one_document_per_near_duplicate_cluster(results):
    rows = listed(results[1])
    fingerprints = np.array([reference_simhash(row[1]) for row in rows], np.uint64)
    component_ids = reference_component_ids(
        [row[0] for row in rows],
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3,
    )
    assert (
        listed(results[2]) == [row for row in rows if row[0] in component_ids] != rows
    )


def test_removes_duplicate_spans(results):
    rows = listed(results[2], "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, reference_repeated_spans(rows), strict=True):
        text_bytes = bytearray(text.encode())
        for start, end in spans:
            text_bytes[start:end] = b"\xff" * (end - start)
        if remaining := text_bytes.decode(errors="ignore"):
            expected.append((doc_id, remaining, len(remaining)))
    assert listed(results[3], "doc_id", "text", "n_chars") == expected
    assert [row[:2] for row in expected] != rows


def test_mix_word_counts_match_plan(results):
    word_counts = Counter()
    for doc_id, text, n_chars in listed(results[4], "doc_id", "text", "n_chars"):
        assert n_chars == len(text)
        word_counts[doc_id] += len(WORD_PATTERN.findall(text))
    plan_df = plan_mix(results[3], settings.build_mix_config(results[3])).filter(
        "taken > 0"
    )
    assert sort_rows(word_counts.items()) == listed(plan_df, "doc_id", "taken")


def test_end_to_end_output_decodes_to_mixed_texts(spark, data_dir, results):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, data_dir), settings.load_byte_pair_codec()
    )
    texts_df = decoded_df.filter("n_tokens = size(ids)").selectExpr(
        "doc_id", "string(decoded)"
    )
    assert listed(texts_df) == listed(results[4], "doc_id", "text")


def test_cli_writes_output_of_every_stage(spark, data_dir, results, tmp_path, capsys):
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    paths = [
        line.partition(" rows in ")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert [listed(spark.read.parquet(path)) for path in paths] == list(
        map(listed, results[1:])
    )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, data_dir, results
):
    good_texts = [
        text for (text,) in listed(results[3].filter("n_chars > 2000"), "text")
    ]
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, good_texts[0], None),
        (3, good_texts[0], None),
    ]
    rows += [
        (None, good_texts[0], "a"),
        (4, good_texts[1] + good_texts[0], "b"),
        (5, "\n".join(good_texts[2:]) * 2, "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score repeats epoch ids row size key copy"
    )
    stage_outputs = run_pipeline_stages(spark, docs, data_dir)
    assert [doc_id for (doc_id,) in listed(stage_outputs[3], "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
    ]
    assert listed(stage_outputs[3].filter("doc_id = 4"), "text") == [(good_texts[1],)]
    assert set(listed(stage_outputs[4], "score", "repeats", "epoch", "row")) == {
        ("extra",) * 4
    }
    assert stage_outputs[5].count() == stage_outputs[4].count() > 0


def test_empty_input_returns_no_rows(spark, data_dir):
    assert (
        run_pipeline_stages(spark, documents(spark, []), data_dir)[-1].collect() == []
    )

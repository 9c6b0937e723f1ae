"""Test that mixing gives each source its exact weighted word budget, subject to the epoch cap."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    WORD_PATTERN,
    documents,
    listed,
    get_physical_plan,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import frames, mixing, queries
from tillhouse.llm.mixing import MixConfig, mix, plan_mix
from tillhouse.llm.settings import build_mix_config, read_table
from tillhouse.sinks.scratch import materialize

SOURCES = (
    ["big"] * 60
    + ["Mid"] * 20
    + ["\U0001f600"] * 12
    + ["Ａ"] * 12
    + [None] * 9
    + ["tiny"]
)
ROWS = [(n, prose(n, 5 + n % 37), source) for n, source in enumerate(SOURCES)]
ROWS += [
    (200, None, "big"),
    (201, "", "void"),
    (202, " \n\t", "Mid"),
    (203, "a b\x0bc", "Mid"),
]


def weights(spark, **source_weights) -> DataFrame:
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def reference_targets(sizes: dict, source_weights: dict, total_words: int) -> dict:
    targets: dict = {}
    while remaining_sources := sizes.keys() - targets.keys():
        scale = (total_words - sum(targets.values())) / sum(
            source_weights[source] for source in remaining_sources
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s in remaining_sources
            if source_weights[s] * scale > 3 * sizes[s]
        }
        targets |= capped_targets or {
            source: source_weights[source] * scale for source in remaining_sources
        }
    return targets


def assert_valid_mix_plan(rows: list) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: i % 3 + 1 for i, s in enumerate(sorted_sources)}, sizes.total()
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_sample_sources_meet_their_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    expected = {
        doc_id: len(WORD_PATTERN.findall(text))
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    assert {row.doc_id: row.size for row in rows} == expected
    assert_valid_mix_plan(rows)


def test_plan_caps_small_sources_at_three_epochs_and_is_deterministic(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "size key target taken weight _range"
    )
    plan_df = plan_mix(docs, build_mix_config(docs))
    rows = plan_df.collect()
    assert_valid_mix_plan(rows)
    assert len(rows) == len(ROWS)
    assert [row.taken == 3 * row.size for row in rows if row.source == "tiny"] == [True]
    assert [row.size for row in sorted(rows) if row.doc_id >= 200] == [0, 0, 0, 2]
    assert listed(plan_df) == listed(
        plan_mix(docs.repartition(5), build_mix_config(docs))
    )


def test_mix_word_counts_match_plan(spark):
    rows = [*ROWS, (300, "\n" + "long  text\t" * 100_000, "solo")]
    docs = with_conflicting_columns(documents(spark, rows), "epoch epochs cut_key key")
    config = MixConfig(weights(spark, big=1, Mid=1, solo=60), total_words=160_000)
    texts = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    epochs_by_doc = {}
    for row in mix(docs, config).collect():
        assert (
            texts[row.doc_id].startswith(row.text) and row.key == row.epochs == "extra"
        )
        word_counts[row.doc_id] += len(WORD_PATTERN.findall(row.text))
        epochs_by_doc.setdefault(row.doc_id, []).append(row.epoch)
    assert word_counts == {
        row.doc_id: row.taken for row in plan_mix(docs, config).collect() if row.taken
    }
    assert word_counts.total() == pytest.approx(160_000, abs=1)
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )


def test_duplicate_rows_and_null_ids_share_source_budget(spark):
    docs = documents(
        spark, [(1, "a b c d e", "x")] * 3 + [(None, f"f g {n}", "y") for n in range(6)]
    )
    plan_df = plan_mix(docs, MixConfig(weights(spark, x=1, y=1), total_words=20))
    allocations = listed(plan_df, "source", "taken")
    assert [word_count for _, word_count in allocations] == [3, 3, 3, 0, 0, 1, 3, 3, 3]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    config = build_mix_config(docs)
    assert plan_mix(docs, config).count() == mix(docs, config).count() == 0


def test_mix_avoids_python_udfs_and_range_partitions_sources(
    spark, data_dir, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df)

    for module in (mixing, frames):
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    docs = read_table(spark, data_dir, "documents")
    plans.append(
        get_physical_plan(
            mix(docs, MixConfig(docs.selectExpr("source", "1 AS weight")))
        )
    )
    assert any("rangepartitioning(source" in plan for plan in plans)
    assert not any("SinglePartition" in plan for plan in plans)
    plans.append(get_physical_plan(queries.source_mix(spark, data_dir)))
    assert not re.search(
        "Python|InArrow|InPandas|RDD|NestedLoop|Cartesian", "".join(plans)
    )

"""Test the compression-based quality classifier's accuracy and calibration on held-out labels."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tests.llm.support import documents, listed, prose, with_conflicting_columns
from tillhouse.llm import queries, settings
from tillhouse.llm.quality import (
    calibrate,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    return prose(seed, words).upper().replace(" ", "### ")


def labels(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def labelled(spark) -> tuple[DataFrame, DataFrame]:
    doc_rows = [(n, (prose if n % 4 else junk)(n, 60 + n)) for n in range(200)] + [
        (200, None)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(201)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return with_conflicting_columns(
        documents(spark, doc_rows), "quality filled"
    ), labels(spark, label_rows)


def test_predicts_held_out_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scores_df = queries.quality_scores(spark, sf_dir)
    rows = scores_df.join(
        settings.read_table(spark, sf_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == settings.read_table(spark, sf_dir, "documents").count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.quality is not None]
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            row.predicted == label for row in eval_rows if row.quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert sum((row.score - row.quality) ** 2 for row in eval_rows) < 0.02 * len(
        eval_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = when(settings.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = settings.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = settings.read_table(spark, data_dir, "documents").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert settings.build_quality_model(
        spark, str(tmp_path)
    ) == settings.build_quality_model(spark, data_dir)


def test_edge_case_rows_are_scored_on_full_text(spark, labelled):
    model = fit_quality_model(*labelled)
    good_text = prose(500, 200)
    bad_text = junk(501, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, bad_text),
    ]
    rows += [(5, bad_text + prose(502, 300_000)), (6, good_text + junk(503, 300_000))]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scores = dict(listed(score_quality(docs, model), "doc_id", "score"))
    assert scores[1] == scores[2] and scores[3] == scores[None]
    assert min(scores[3], scores[5]) > 0.9 > 0.1 > max(scores[4], scores[6])
    filtered_df = drop_low_quality(docs, model, 0.3)
    assert listed(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 3, 3, 5)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_dictionaries_exclude_boilerplate_shared_by_both_classes(labelled):
    docs, labels_df = labelled
    footer = lit("\nSubscribe to our newsletter for more of the same.")
    model = fit_quality_model(
        docs.withColumn("text", concat("text", footer)), labels_df
    )
    assert b"newsletter" not in model.dictionaries.good + model.dictionaries.bad


def test_training_sample_respects_byte_and_row_limits(labelled):
    for limit_kwargs in ({"sample_bytes": 4000}, {"sample_rows": 2}):
        dictionaries = fit_quality_model(*labelled, **limit_kwargs).dictionaries
        assert 0 < len(dictionaries.good) + len(dictionaries.bad) <= 5000


def test_falls_back_to_base_rate_when_classes_are_missing(spark, labelled):
    docs, labels_df = labelled
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert set(listed(score_quality(docs, empty_model), "score")) == {(0.5,)}
    positive_only_model = fit_quality_model(docs, labels_df.filter("quality = 1"))
    assert min(listed(score_quality(docs, positive_only_model), "score")) > (0.9,)


def test_mean_calibrated_score_matches_base_rate_despite_outliers():
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 300, 1500):
        is_good = rng.random(size) < rng.random()
        margins = (
            rng.normal(size=size) * 10 ** rng.uniform(-4, -1)
            + is_good * rng.random() / 5
        )
        margins[0] = rng.uniform(-1, 1)
        slope, intercept = calibrate(margins, is_good)
        expected_good_count = np.exp(
            -np.logaddexp(0, -slope * margins - intercept)
        ).sum()
        assert expected_good_count == pytest.approx(is_good.sum(), abs=1)

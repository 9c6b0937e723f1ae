"""Test that approximate nearest-neighbour search has high recall and exact similarity scores."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    embeddings,
    listed,
    get_physical_plan,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.multi_index import BinaryQuantizer, MultiIndex
from tillhouse.llm.neighbours import build_index
from tillhouse.llm.settings import read_table
from tillhouse.llm.vectors import directions


def validate_and_compute_recall(
    results: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate scores and ranks, and return recall@k. Vector ids are row indices into `matrix`."""
    unit_vectors = directions(matrix.astype(np.float32).astype(float))
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert all(
        score == pytest.approx(unit_vectors[q] @ unit_vectors[v], abs=1e-12)
        for q, _, v, score in results
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = {
        q: [v for v in np.argsort(-unit_vectors @ unit_vectors[q])[: k + 1] if v != q]
        for q in query_ids
    }
    return np.mean(
        [vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in results]
    )


@pytest.mark.parametrize("size", [5, 3000])
def test_probing_retrieves_every_code_within_hamming_radius(size):
    rng = np.random.default_rng(size)
    bits = rng.random((size, 128)) < rng.random((size, 1)) / 2
    codes = np.packbits(bits, axis=1).view("<i8")
    index = MultiIndex(codes)
    distances = (bits[:5, None] != bits).sum(axis=2)
    retrieved = np.zeros(distances.shape, bool)
    for radius in range(129):
        retrieved[index.probe(index.keys(codes[:5]), radius)] = True
        assert retrieved[distances <= radius].all()
        assert radius or not retrieved.all()


@pytest.mark.parametrize(("dimensions", "bits"), [(16, 64), (100, 64)])
def test_learned_rotation_quantizes_better_than_random_rotation(dimensions, bits):
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(20, dimensions)).repeat(40, 0) + rng.normal(
        size=(800, dimensions)
    )
    quantizer = BinaryQuantizer.fit(sample, bits, seed=0)
    projected = (directions(sample) - quantizer.centre) @ quantizer.rotation
    assert np.allclose(np.linalg.svd(quantizer.rotation, compute_uv=False), 1)
    assert (
        abs(projected).sum()
        > 1.02 * abs(projected @ np.linalg.qr(rng.normal(size=(64, 64))).Q).sum()
    )


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [row[1] for row in listed(read_table(spark, sf_dir, "embeddings"))]
    )
    results = listed(queries.nearest_neighbours(spark, sf_dir))
    assert (
        validate_and_compute_recall(results, matrix, range(0, len(matrix), 50), 5)
        >= 0.95
    )


@pytest.mark.parametrize(("dimensions", "offset"), [(24, 0), (200, 3)])
def test_recall_on_clusters_over_many_shards_and_blocks(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    matrix = offset + rng.normal(size=(30, dimensions)).repeat(100, 0)
    matrix += 0.6 * rng.normal(size=matrix.shape)
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, sample_rows=500)
    result_df = index.search(
        vectors.filter("vec_id % 10 = 0"), 3, values_per_task=200 * dimensions
    )
    assert index.rows.count() == len(matrix)
    assert (
        validate_and_compute_recall(
            listed(result_df), matrix, range(0, len(matrix), 10), 3
        )
        >= 0.95
    )


def test_queries_with_close_neighbours_resolve_in_first_pass(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(500, 32)).repeat(4, 0) + 0.02 * rng.normal(
        size=(2000, 32)
    )
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    result_df = build_index(vectors).search(vectors.filter("vec_id % 10 = 0"), 3)
    assert "InArrow" not in get_physical_plan(result_df)
    assert (
        validate_and_compute_recall(
            listed(result_df), matrix, range(0, len(matrix), 10), 3
        )
        == 1
    )


def test_neighbours_are_deduplicated_by_id(spark):
    rows = [(vec_id, [1.0, vec_id / 100]) for vec_id in range(60) for _ in range(9)]
    vectors = embeddings(spark, rows)
    result_df = build_index(vectors).search(vectors.filter("vec_id = 0"), 20)
    assert [row[2] for row in listed(result_df)] == list(range(1, 21))


def test_ties_are_broken_by_smallest_id(spark):
    vectors = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400)])
    result_df = build_index(vectors).search(vectors.filter("vec_id IN (1, 399)"), 3)
    assert [row[2] for row in listed(result_df)] == [0, 2, 3, 0, 1, 2]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [2.0, 0.0]),
        (10, [2.0, 0.0]),
    ]
    rows += [(11, [-1e-30, 0.0]), *[(12, [3.0, 4.0])] * 9]
    vectors = with_conflicting_columns(
        embeddings(spark, rows), "code score rank shard query_id"
    )
    assert listed(build_index(vectors).search(vectors.filter("vec_id <= 10"), 5)) == [
        (10, 1, 12, 0.6),
        (10, 2, 11, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert build_index(empty_df).search(single_row_df, 5).collect() == []
    assert (
        build_index(single_row_df).search(empty_df.union(single_row_df), 5).collect()
        == []
    )

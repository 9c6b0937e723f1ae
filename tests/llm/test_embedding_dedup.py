"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from tests.llm.support import (
    embeddings,
    listed,
    sort_rows,
    reference_component_ids,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.settings import read_table
from tillhouse.llm.vectors import directions


def brute_force_near_duplicates(rows: list) -> list[tuple]:
    ids, matrix, labels = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = directions(matrix.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_component_ids(ids, adjacency)
    return sort_rows(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1) - 1,
            component_ids,
            ids == component_ids,
            strict=True,
        )
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = reduce(np.kron, [np.array([[1.0, 1], [1, -1]])] * 4)
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


@pytest.mark.parametrize("dimensions", [5, 64, 300])
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(dimensions):
    rng = np.random.default_rng(dimensions)
    base, unrelated = (
        directions(rng.normal(size=(4000, dimensions))) for _ in range(2)
    )
    orthogonal = directions(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(candidates: np.ndarray) -> float:
        a = CrossPolytopeHash().buckets(base)
        b = CrossPolytopeHash().buckets(candidates)
        return ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean()

    assert (
        compute_collision_rate(0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal) > 0.999
    )
    assert compute_collision_rate(unrelated) < (0.1 if dimensions < 64 else 0.002)


@pytest.mark.parametrize(
    ("cosine", "count"),
    [
        (1, 0),
        (0.98, 0),
        (0.98, 10**4),
        (0.98, 10**7),
        (0.98, 10**10),
        (0.9, 10**5),
        (0.6, 100),
    ],
)
def test_tuned_lsh_has_full_recall_across_thresholds_and_sizes(cosine, count):
    rng = np.random.default_rng(2)
    base, unrelated = (directions(rng.normal(size=(2000, 96))) for _ in range(2))
    orthogonal = directions(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = CrossPolytopeHash.suited_to(cosine, count)
    a, b = map(lsh.buckets, (base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal))
    assert ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).all()


@pytest.mark.parametrize("count", [10**power for power in range(3, 13)])
def test_expected_random_collisions_per_vector_stay_below_one(count):
    lsh = CrossPolytopeHash.suited_to(0.98, count)
    assert count * lsh.tables * lsh.probes / 128**lsh.hashes < 1


@pytest.mark.parametrize("tile_side", [512, 25])
def test_matches_brute_force_regardless_of_tile_size(spark, tile_side):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 48))
    cluster_ids = np.concatenate([np.zeros(250, int), rng.integers(150, size=500)])
    noise = rng.normal(size=(750, 48)) * rng.choice(
        [0, 0.05, 0.13, 0.15], size=(750, 1)
    )
    matrix = (centroids[cluster_ids] + noise).astype(np.float32)
    labels = rng.integers(2, size=750)
    rows = list(
        zip(
            rng.permutation(750).tolist(), matrix.tolist(), labels.tolist(), strict=True
        )
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), within="label", tile_side=tile_side
    )
    assert listed(result_df) == brute_force_near_duplicates(rows)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").collect()
    assert listed(
        queries.embedding_groups(spark, data_dir)
    ) == brute_force_near_duplicates(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    rows += [
        (None, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e30, 2e30], 0),
        (21, [1e30, 2e30], 0),
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, rows), "node kept n_links digest bucket"
    )
    assert listed(find_near_duplicate_vectors(vectors, within="label")) == [
        *[(None, 0, None, True), *singletons],
        *[(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []

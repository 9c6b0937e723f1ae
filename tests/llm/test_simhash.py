"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    listed,
    sort_rows,
    reference_simhash,
    prose,
    load_sample_texts,
    reference_component_ids,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.hamming_trie import find_hamming_edges, traverse_node_pairs
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def pairwise_hamming_distances(codes: list[int]) -> np.ndarray:
    values = np.array(codes, np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def generate_clustered_codes(seed: int, count: int, free_bits: int = 64) -> list[int]:
    """Generate distinct 64-bit codes, most within a small Hamming distance of another."""
    rng, codes = random.Random(seed), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(free_bits), rng.randint(1, 6))
        )
        codes.append(
            rng.choice(codes) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return sorted(set(codes))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(length):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two WÖRDS",
        "a b a b a b a",
        "x" + " " * 3_000_000 + "y",
    ]
    for text in [*texts, prose(length, 200_000)]:
        assert fingerprint(
            (text or "").encode(), length
        ) % 2**64 == reference_simhash(text, length)


def test_traversal_from_root_finds_each_near_pair_once():
    codes = generate_clustered_codes(1, 1500)
    root = np.array([[0], [len(codes)], [0], [len(codes)], [0]])
    batches = traverse_node_pairs(np.array(codes, np.uint64), root, 0, [3] * 64)
    pairs = sorted(
        [a, b] for left, right in batches for a, b in zip(left, right, strict=True)
    )
    assert (
        pairs
        == np.argwhere(np.triu(pairwise_hamming_distances(codes) <= 3, 1)).tolist()
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size", "free_bits"),
    [(3, 10_000, 64), (3, 150, 64), (2, 200, 12), (6, 10_000, 64), (0, 2, 64)],
)
def test_connected_components_are_independent_of_cell_size(
    spark, max_distance, cell_size, free_bits
):
    codes = generate_clustered_codes(max_distance, 1200, free_bits)
    codes_df = spark.createDataFrame(
        pa.table({"code": np.array(codes, np.uint64).astype(np.int64)})
    )
    index_by_code = {code: n for n, code in enumerate(codes)}
    adjacency = np.zeros([len(codes)] * 2, bool)
    for code, neighbor in find_hamming_edges(
        codes_df, max_distance, cell_size
    ).collect():
        adjacency[index_by_code[code % 2**64], index_by_code[neighbor % 2**64]] = True
    ids = range(len(codes))
    expected = reference_component_ids(
        ids, pairwise_hamming_distances(codes) <= max_distance
    )
    assert reference_component_ids(ids, adjacency | adjacency.T) == expected


def test_sample_groups_match_brute_force(spark, data_dir):
    texts = load_sample_texts(data_dir)
    codes = [reference_simhash(text) for text in texts.values()]
    components = reference_component_ids(
        list(texts), pairwise_hamming_distances(codes) <= 3
    )
    expected = zip(texts, (f"{code:016x}" for code in codes), components, strict=True)
    assert listed(queries.simhash_groups(spark, data_dir)) == sort_rows(expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = prose(1, 1600).split()
    rows = [(500 - n, " ".join(words[n : n + 1500])) for n in range(100)] + [
        (1, prose(2, 1500))
    ]
    ids = [row[0] for row in rows]
    codes = [reference_simhash(row[1]) for row in rows]
    components = reference_component_ids(ids, pairwise_hamming_distances(codes) <= 3)
    groups = find_near_duplicate_groups(documents(spark, rows))
    assert listed(groups, "doc_id", "component_id") == sort_rows(
        zip(ids, components, strict=True)
    )
    assert len(set(components)) < len(set(codes)) / 5


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = prose(1, 3000)
    rows = [
        (1, None),
        (2, ""),
        (-3, " \n"),
        (4, text),
        (4, text),
        (5, text + " end"),
        (6, "Solo"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text)]), "code component_id row copy root"
    )
    groups = listed(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (-3, -3),
        (1, -3),
        (2, -3),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert listed(deduplicated_df, "doc_id", "row") == [
        (n, "extra") for n in (None, -3, 4, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

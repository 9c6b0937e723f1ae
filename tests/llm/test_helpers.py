"""Test the utilities shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.support import listed, sort_rows
from tillhouse.llm import perfect_hash
from tillhouse.llm.arrays import MemoCache, rebatch_by_group
from tillhouse.llm.frames import bounded_sample, with_prefix_sums


@pytest.mark.parametrize("size", [*range(12), 1000, 200_000])
def test_perfect_hash_fills_every_slot_once(size):
    for keys in (
        np.arange(size) - 5,
        np.random.default_rng(size).integers(2**63, size=size),
    ):
        slots = perfect_hash.lookup_slots(keys, perfect_hash.find_pilots(keys), size)
        assert np.array_equal(np.sort(slots), np.arange(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([1, 2, 1]))


def test_memo_cache_recomputes_only_after_eviction():
    computed_keys = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        computed_keys.extend(strings.to_pylist())
        return pc.binary_length(strings)

    cache = MemoCache(compute_lengths, capacity=200)
    for size in range(2, 60):
        assert cache(pa.array([b"a", b"b" * size, b"a", b"bb"])).to_pylist() == [
            1,
            size,
            1,
            2,
        ]
    assert len(computed_keys) == len(set(computed_keys))
    cache(pa.array([b"b" * 30]))
    assert computed_keys.count(b"b" * 30) == 2


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3], [4, 5])
    ]
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, ["key"])
    ]
    assert keys_per_table == [[1, 1, 1], [2, 2, 2], [3, 4], [5]]


def test_prefix_sums_accumulate_across_range_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "nullif(least(id % 9, 2), 0) AS kind", "id", "id % 7 AS size"
    )
    running_totals, expected = {}, []
    for kind, row_id, size in df.collect():
        expected.append((row_id, running_totals.get(kind, 0)))
        running_totals[kind] = running_totals.get(kind, 0) + size
    result_df = with_prefix_sums(df, ["id"], "size", "before", within=["kind"])
    assert listed(result_df, "id", "before") == sort_rows(expected)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        listed(bounded_sample(spark.range(0, 50_000, 1, n), "id", 40, 0))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]

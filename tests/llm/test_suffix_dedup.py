"""Test duplicate span detection against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    listed,
    sort_rows,
    reference_repeated_spans,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries, suffix_runs
from tillhouse.llm.suffix_blocks import Block, WindowLayout, pack_blocks
from tillhouse.llm.suffix_dedup import mark_duplicate_spans, remove_duplicate_spans

WIDTH = 6
STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=WIDTH, max_size=WIDTH).map(
    bytes
)


def generate_texts_with_repeats(seed: int) -> list[tuple[int, str]]:
    """Generate texts mixing random words, excerpts near the minimum span length, and short repeats."""
    rng = random.Random(seed)
    source = prose(seed, 600)

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        kind = rng.random()
        if kind < 0.6:
            return source[
                start : start + rng.choice([18, 30, 44, 46, 48, 50, 52, 70, 400])
            ]
        if kind < 0.75:
            return rng.choice(["a", "\0", "ab", "word ", "é"]) * rng.randint(8, 90)
        return prose(rng.getrandbits(30), rng.randint(0, 12))

    ids = rng.sample(range(-100, 1000), 250)
    return [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 9))))
        for doc_id in ids
    ]


def assert_spans(spark, rows: list, min_length: int = 50, **options) -> None:
    marked_rows = mark_duplicate_spans(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeats))) for row in marked_rows
    ]
    expected = [
        (*row, spans)
        for row, spans in zip(
            rows, reference_repeated_spans(rows, min_length), strict=True
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(STRINGS, max_size=12).map(sorted), min_size=1, max_size=11))
def test_loser_tree_merge_returns_sort_order_and_common_prefix_lengths(sorted_runs):
    runs = []
    for strings in sorted_runs:
        matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, WIDTH)
        prefix_lengths = suffix_runs.common_prefix_lengths(matrix)
        runs.append(
            suffix_runs.SortedRun(
                prefix_lengths,
                suffix_runs.extract_tails(matrix, prefix_lengths).tobytes(),
            )
        )
    order, prefix_lengths = suffix_runs.merge_runs(runs, WIDTH)
    expected = sorted(string for strings in sorted_runs for string in strings)
    assert [
        bytes(row) for row in suffix_runs.decode_runs(runs, WIDTH)[order]
    ] == expected
    assert prefix_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowd"),
    [
        (50, 2**22, 4096),
        (50, 700, 4096),
        (50, 5000, 6),
        (50, 3000, 0),
        (17, 2000, 40),
        (70, 999, 9),
    ],
)
def test_spans_match_reference_across_tuning_parameters(
    spark, length, block_bytes, crowd
):
    assert_spans(
        spark,
        generate_texts_with_repeats(block_bytes),
        length,
        block_bytes=block_bytes,
        crowd=crowd,
    )


def test_sample_documents_match_reference(spark, data_dir):
    rows = list(load_sample_texts(data_dir).items())
    expected = []
    for (doc_id, text), spans in zip(rows, reference_repeated_spans(rows), strict=True):
        remaining_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert listed(queries.repeated_passages(spark, data_dir)) == sort_rows(expected)


def test_edge_case_spans_match_reference(spark):
    text_a = prose(1, 40)
    text_b = prose(2, 40)
    long_text = prose(3, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (3, text_b + text_b),
        (None, text_a),
        (4, text_b),
        (4, text_b),
    ]
    rows += [
        (5, long_text),
        (6, long_text[1000:] + "a" * 400_000),
        (7, "b" + "a" * 400_000),
        (8, "a" * 49),
    ]
    rows += [(-1, text_a[:30]), (0, text_a[30:60])]
    assert_spans(spark, rows, block_bytes=2**18)
    assert mark_duplicate_spans(documents(spark, [])).collect() == []


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    shared = "x" * 20 + " a passage that both documents have "
    docs = documents(
        spark, [(1, f"ä{shared}é"), (2, f"(Ĥ{shared}è)"), (3, None), (4, shared)]
    )
    deduplicated_df = remove_duplicate_spans(
        with_conflicting_columns(docs, "repeats text_hash start block")
    )
    expected = [f"ä{shared}é", "()", None, ""]
    assert listed(deduplicated_df, "doc_id", "text", "text_hash") == [
        (doc_id, text, "extra") for doc_id, text in enumerate(expected, 1)
    ]


def test_sparse_suffixes_cover_all_windows(spark):
    text = prose(1, 30_000).encode()
    table = spark.createDataFrame(
        [(1, 0, text)], "id long, hash long, text binary"
    ).toArrow()
    (packed,) = pack_blocks(WindowLayout(50), 2**22, table.to_batches())
    suffixes = Block(WindowLayout(50), **packed.to_pylist()[0]).suffixes()
    assert suffixes["windows"].sum() == len(text) - 49
    assert len(suffixes) < len(text) / 12

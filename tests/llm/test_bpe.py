"""Test that byte-level BPE matches tiktoken's token ids and decodes back to the original bytes."""

from __future__ import annotations

import base64
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    listed,
    sort_rows,
    get_physical_plan,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, queries
from tillhouse.llm.settings import load_byte_pair_codec, resolve_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return load_byte_pair_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_sample_documents_round_trip(spark, data_dir, expected_ids):
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = np.array(expected_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert listed(result_df) == sort_rows(expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("of_texts(") == 1
    )


def test_round_trip_preserves_edge_case_rows_and_extra_columns(
    spark, codec, expected_ids
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "twice"), (4, "twice")]
    rows.append((99, prose(1, 600_000)))
    docs = with_conflicting_columns(documents(spark, rows), "ids decoded note")
    result_df = bpe.decode(bpe.encode(docs, codec), codec)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert listed(result_df, "doc_id", "ids", "decoded", "note") == sort_rows(expected)
    assert bpe.decode(bpe.encode(documents(spark, []), codec), codec).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n'sta1é日! ", max_size=30), min_size=1, max_size=5))
def test_random_texts_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(as_bytes(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_all_assigned_unicode_characters_match_tiktoken(expected_ids):
    chars = map(chr, range(sys.maxunicode + 1))
    assigned_chars = (
        char for char in chars if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"a{char}'s \n\n{char}" for char in assigned_chars)
    assert load_byte_pair_codec().encode(as_bytes([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_equal_ranks_merge_leftmost_and_exact_vocabulary_matches_skip_merging():
    ranks = SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 257}
    assert bpe.merge_bytes(b"aaaaa", ranks) == [256, 256, 97]
    assert bpe.BytePairCodec(ranks).encode(as_bytes(["xyz", "xyzx"])).to_pylist() == [
        [257],
        list(b"xyzx"),
    ]


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(codec):
    assert codec.decode(codec.encode(pa.array([b"a\xffb"]))).to_pylist() == [
        "a�b".encode()
    ]
    ids = pa.array([[10**6], [-1], [None], None, []], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [None, None, None, None, b""]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BytePairCodec({b"a": 0})

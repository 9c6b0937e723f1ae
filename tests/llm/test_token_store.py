"""Test that token store lookups return exactly the token IDs produced by the tokenizer."""

from __future__ import annotations

import pickle
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    listed,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.settings import resolve_tokenizer_path
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import TextEncoder


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected_ids():
    return load_reference_encoder("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("  \n\n\t'stA1é×日.! \u0085", max_size=20), min_size=1, max_size=8)
)
def test_fragment_encoding_matches_full_text_encoding(encoder, expected_ids, texts):
    assert encoder.encode(as_bytes(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


# Synthetic input: many of these byte sequences are deliberately invalid UTF-8.
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"  \na.\xc3\xa9\xe3\x80\xff")).map(bytes), min_size=1
    )
)
def test_invalid_utf8_encodes_as_replacement_characters(encoder, expected_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    assert encoded == [expected_ids(text.decode(errors="replace")) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_pickled_after_use_matches_reference(name):
    original = TextEncoder(resolve_tokenizer_path(name))
    texts = ["a <|endoftext|> b"]
    original.encode(as_bytes(["first use"]))
    unpickled = pickle.loads(pickle.dumps(original))
    assert unpickled.encode(as_bytes(texts)).to_pylist() == list(
        map(load_reference_encoder(name), texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoded = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json")).encode(
        as_bytes(EDGE_CASE_TEXTS)
    )
    assert encoded.to_pylist() == list(
        map(load_reference_encoder("word_bpe_49k.json"), EDGE_CASE_TEXTS)
    )


def test_sample_documents_round_trip(spark, data_dir, expected_ids):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(data_dir).items()):
        ids = np.array([*expected_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert listed(queries.stored_tokens(spark, data_dir)) == expected


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, many_partitions, encoder, expected_ids, end_id, id_type
):
    rows = [
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(n * 7, prose(n, 9)) for n in range(10, 300)]
    rows += [(2**63 - 1, prose(1, 200_000)), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "tie shard start offset ids part"
    )
    store_dir = tmp_path / "token store"
    write_token_store(docs, str(store_dir), encoder, end_id)
    store = TokenStore.open(spark, str(store_dir))

    expected = [(doc_id, [*expected_ids(text), end_id]) for doc_id, text in rows]
    shards = [
        np.fromfile(path, id_type) for path in sorted(store_dir.glob("ids-*.bin"))
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [n for _, ids in expected for n in ids]
    assert [
        row[1:] for row in listed(store.scan(spark), "start", "doc_id", "ids")
    ] == expected

    tokens_by_doc_id = dict(expected[:-1])
    assert all(
        store.get(doc_id).tolist() == ids for doc_id, ids in tokens_by_doc_id.items()
    )
    assert all(
        store.get(doc_id) is None
        for doc_id in range(-500, 3000)
        if doc_id not in tokens_by_doc_id
    )
    fetched_df = store.fetch(
        documents(spark, [(n,) for n in (None, 0, 50, 50, 51, 700, 714, 715)])
    )
    assert listed(fetched_df, "doc_id", "ids") == [
        (n, tokens_by_doc_id[n]) for n in (0, 50, 700, 714)
    ]


def test_empty_store_has_no_keys_and_rejects_overwrite(spark, tmp_path, encoder):
    store = write_token_store(documents(spark, []), str(tmp_path), encoder, 2)
    assert store.get(1) is None
    assert (
        store.fetch(documents(spark, [(1,)])).collect()
        == store.scan(spark).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), encoder, 2)


def test_truncated_shard_raises(spark, tmp_path, encoder):
    store = write_token_store(
        documents(spark, [(1, "some words")]), str(tmp_path), encoder, 2
    )
    for shard in Path(tmp_path).glob("ids-*.bin"):
        shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(ValueError, match="smaller than requested"):
        store.get(1)

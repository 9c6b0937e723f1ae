"""Test unigram token counts against SentencePiece and `tokenizers` using the same vocabulary."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    listed,
    sort_rows,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.settings import resolve_tokenizer_path
from tillhouse.llm.token_counts import UnigramCounter, count_tokens

PIECE_TYPES = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def model() -> ModelProto:
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    return proto


def build_small_model(scores: dict[str, int], byte_fallback: bool) -> bytes:
    proto = ModelProto(trainer_spec={"byte_fallback": byte_fallback})
    proto.pieces.add(piece="<unk>", type=PIECE_TYPES.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=PIECE_TYPES.BYTE)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


@pytest.fixture(scope="module")
def expected_count(model):
    normalize = SentencePieceProcessor(model_proto=model.SerializeToString()).normalize
    pieces = [
        (p.piece, p.score)
        for p in model.pieces
        if p.type in (PIECE_TYPES.NORMAL, PIECE_TYPES.BYTE)
    ]
    encoder = Unigram(
        [("<never in a text>", 0.0), *pieces], unk_id=0, byte_fallback=True
    )
    return lambda text: len(encoder.tokenize(normalize(text or "")))


def test_sample_counts_match_tokenizers_library(spark, data_dir, expected_count):
    expected = [
        (doc_id, expected_count(text))
        for doc_id, text in load_sample_texts(data_dir).items()
    ]
    assert listed(queries.token_counts(spark, data_dir)) == sort_rows(expected)


def test_sample_counts_match_sentencepiece_with_clamped_scores(data_dir, model):
    # Whitespace pieces score -1e9. Clamp them so float32 sums do not round away the other scores.
    clamped_model = ModelProto.FromString(model.SerializeToString())
    for piece in clamped_model.pieces:
        piece.score = max(piece.score, -40_000)
    model_bytes = clamped_model.SerializeToString()
    texts = list(load_sample_texts(data_dir).values())
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model_bytes).encode(texts))
    )
    assert UnigramCounter(model_bytes).count(as_bytes(texts)).to_pylist() == expected


def test_preserves_edge_case_rows_and_extra_columns(spark, model, expected_count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "twice"), (4, "twice")]
    rows.append((99, prose(1, 300_000)))
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens note")
    counter = UnigramCounter(model.SerializeToString())
    expected = [(doc_id, expected_count(text), "extra") for doc_id, text in rows]
    assert listed(
        count_tokens(docs, counter), "doc_id", "n_tokens", "note"
    ) == sort_rows(expected)
    assert count_tokens(documents(spark, []), counter).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("aab é日", max_size=25), min_size=1, max_size=8),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_sentencepiece(scores, texts, byte_fallback):
    model_bytes = build_small_model(scores, byte_fallback)
    expected = [
        len(SentencePieceProcessor(model_proto=model_bytes).encode(text))
        for text in texts
    ]
    assert UnigramCounter(model_bytes).count(as_bytes(texts)).to_pylist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "b": -9, "c": -1, "bc": -1, "▁ab": -2}
    assert UnigramCounter(build_small_model(scores, False)).count(
        as_bytes(["abc"])
    ).to_pylist() == [3]

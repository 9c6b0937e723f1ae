"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
those matches keeps only the best score and its token count for each position.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillhouse.llm.arrays import MemoCache, sizes_to_offsets, split_texts
from tillhouse.llm.workers import apply_text_udf

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count tokens under unigram encoding, using a SentencePiece model's pieces and scores.

    The segmentation with the highest total score is chosen, with ties broken by the longest last
    piece. An out-of-vocabulary character counts as one token per byte if the model uses byte
    fallback; otherwise consecutive unknown characters count as one token. Scores are summed in
    double precision, as in the tokenizers library. SentencePiece follows the same rules, and gives
    the same counts wherever its single-precision sums are not rounded.

    A BPE model's vocabulary also works, but its own encoder merges greedily and so produces
    different counts.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        piece_types = ModelProto.SentencePiece
        if any(piece.type == piece_types.USER_DEFINED for piece in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self._model = model
        self._scores = {
            p.piece: p.score for p in proto.pieces if p.type == piece_types.NORMAL
        }
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._falls_back_on_bytes = proto.trainer_spec.byte_fallback

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """Read a SentencePiece model file."""
        return cls(Path(path).read_bytes())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a binary array."""
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        normalized = pa.array(map(self._processor.normalize, strings), pa.string())
        fragments, bounds = split_texts(
            normalized, lambda data: self._is_seam[data[:-1], data[1:]]
        )
        return pa.array(
            np.diff(sizes_to_offsets(self._count_once(fragments).to_numpy())[bounds])
        )

    def _viterbi(self, fragment: str) -> int:
        size = len(fragment) + 1
        best_scores = [0.0] + [-inf] * size
        token_counts = [0] * size
        last_start = [0] * size
        ends_with_unknown = [False] * size
        for last_pos, (length, score, is_unknown) in self._matches(fragment):
            end = last_pos + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end] or (
                score == best_scores[end] and start < last_start[end]
            ):
                if not is_unknown:
                    added_tokens = 1
                elif self._falls_back_on_bytes:
                    added_tokens = len(fragment[start].encode())
                else:
                    added_tokens = not ends_with_unknown[start]
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[start] + added_tokens,
                )
                last_start[end], ends_with_unknown[end] = start, is_unknown
        return token_counts[-1]

    def _matches(self, fragment: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        """Return all matching pieces and unknown characters, ordered by end position."""
        matches = self._automaton.iter(fragment)
        if self._characters.issuperset(fragment):
            return matches
        unknown_positions = (
            pos for pos, char in enumerate(fragment) if char not in self._characters
        )
        return sorted(
            [
                *matches,
                *((pos, (1, self._unknown_score, True)) for pos in unknown_positions),
            ]
        )

    @cached_property
    def _count_once(self) -> MemoCache:
        def count_batch(fragments: pa.Array) -> pa.Array:
            return pa.array(
                map(self._viterbi, fragments.cast(pa.string()).to_pylist()), pa.int64()
            )

        return MemoCache(count_batch)

    @cached_property
    def _is_seam(self) -> np.ndarray:
        """Lookup table of byte pairs that no token spans, so splitting there preserves counts."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece in self._scores:
            for pair in pairwise(piece.encode()):
                is_boundary[pair] = False
        if not self._falls_back_on_bytes:
            in_vocab = np.array(
                [byte < 0x80 and chr(byte) in self._characters for byte in range(256)]
            )
            is_boundary &= in_vocab[:, None] | in_vocab
        return is_boundary

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        """Used only to apply the model's text normalization."""
        return SentencePieceProcessor(model_proto=self._model)


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, excluding special tokens.

    Null and empty texts get 0. Invalid UTF-8 bytes are decoded as U+FFFD. Rows are processed
    independently, so duplicate rows and other columns are preserved and there is no shuffle.
    """
    return docs.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, counter.count, "long")
    )

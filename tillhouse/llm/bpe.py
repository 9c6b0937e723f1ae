"""Byte-level BPE encoding and decoding, with the same token ids as tiktoken.

Pre-tokens are encoded in two stages. A vectorized lookup in a minimal perfect hash resolves those
already in the vocabulary. The rest go through BPE merging, which stores their bytes in a linked
list and uses a heap to find the lowest-ranked pair.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm import perfect_hash
from tillhouse.llm.arrays import MemoCache, sizes_to_offsets, concat_lists
from tillhouse.llm.workers import apply_text_udf, prepare

# Contractions, then runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of pre-tokens held as Python objects at a time.
_PIECES_PER_BATCH = 2**19
_ID_LIST_TYPE = pa.list_(pa.int32())


class BytePairCodec:
    """BPE codec defined by a token-to-rank vocabulary and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        if self._pattern.groups:
            raise ValueError(
                "the split pattern must not capture groups; write them as (?:...)"
            )

        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        keys = _keys(list(ranks))
        self._pilots = perfect_hash.find_pilots(keys)
        self._rank_in_slot = np.empty(len(keys), np.int32)
        self._rank_in_slot[perfect_hash.lookup_slots(keys, self._pilots, len(keys))] = (
            list(ranks.values())
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, given as bytes, to a list of token ids."""
        chunks_by_text = [
            list(self._pre_tokens(raw.decode(errors="replace")))
            for raw in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(
            [chunk for chunks in chunks_by_text for chunk in chunks]
        )
        dict_encoded = pc.dictionary_encode(pieces.cast(pa.binary()))
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_lists(
            ids, sizes_to_offsets([sum(map(len, chunks)) for chunks in chunks_by_text])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or NULL if it is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _pre_tokens(self, text: str) -> Iterator[pa.Array]:
        if len(text) <= _PIECES_PER_BATCH:
            yield pa.array(self._pattern.findall(text), pa.string())
            return
        matches = self._pattern.finditer(text)
        while pieces := [match[0] for match in islice(matches, _PIECES_PER_BATCH)]:
            yield pa.array(pieces, pa.string())

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        slots = perfect_hash.lookup_slots(
            _keys(pieces.to_pylist()), self._pilots, len(self._ranks)
        )
        ranks = self._rank_in_slot[slots]
        is_token = pc.equal(self._tokens.take(ranks), pieces).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_token)
        misses = np.flatnonzero(~is_token)
        hit_ids = pa.ListArray.from_arrays(
            np.arange(len(hits) + 1, dtype=np.int32), ranks[hits]
        )
        all_ids = pa.concat_arrays([hit_ids, self._merged(pieces.take(misses))])
        return all_ids.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    @cached_property
    def _merged(self) -> MemoCache:
        def merge_pieces(pieces: pa.Array) -> pa.Array:
            return pa.array(
                [merge_bytes(piece, ranks) for piece in pieces.to_pylist()],
                _ID_LIST_TYPE,
            )

        ranks = self._ranks
        return MemoCache(merge_pieces)


def _keys(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by merging adjacent pairs, lowest rank first and leftmost on ties."""
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of segments, each identified by its start offset.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue  # Stale entry: one of the two segments has already been merged.
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `ids`, the token ids of each full text. No special tokens are added or recognized.

    Rows are encoded independently without a shuffle, preserving duplicates and other columns.
    Null or empty text produces no ids. Invalid UTF-8 is replaced with U+FFFD.
    """
    return docs.withColumn(
        "ids", apply_text_udf(docs.sparkSession, codec.encode, "array<int>")
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `decoded`, the bytes decoded from `ids`, or NULL for a null list or an unknown id."""
    broadcast_codec = prepare(encoded_df.sparkSession).sparkContext.broadcast(codec)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.withColumn("decoded", decode_ids("ids"))

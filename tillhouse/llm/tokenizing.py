"""Text encoding with the `tokenizers` library, cached to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    MemoCache,
    to_binary_array,
    sizes_to_offsets,
    split_texts,
    concat_lists,
    get_string_buffers,
)

# `Encoding` objects are large, so limit how many are held in memory at once.
_ENCODINGS_PER_BATCH = 512
_FRAGMENTS_PER_ENCODING = 64

# BPE options that make encoding nondeterministic or add markers to a token's literal bytes.
_NON_PLAIN_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


class TextEncoder:
    """Encodes text using a `tokenizer.json`, without special tokens, truncation or padding.

    Special token strings are treated as ordinary text. Plain byte-level BPE encodes each pre-token
    independently, so texts are split at guaranteed pre-token boundaries and each distinct fragment
    is encoded once. All other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        tokenizer = Tokenizer.from_str(self._definition)
        vocabulary = tokenizer.get_vocab()
        self._by_fragment = (
            isinstance(tokenizer.model, BPE)
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(map(model.get, _NON_PLAIN_BPE_OPTIONS))
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(token["special"] for token in config["added_tokens"])
        )
        self.largest_id: int = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __getstate__(self) -> dict:
        """Exclude cached properties, since a pickled tokenizer loses its special token setting."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in vars(TextEncoder)
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids for each text, given as bytes. Invalid UTF-8 is decoded as U+FFFD."""
        if not self._by_fragment:
            return self._encode_whole(texts)
        fragments, offsets = split_texts(texts, _find_pre_token_boundaries)
        return concat_lists(self._encode_once(fragments), offsets)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        sizes, ids = [], [np.empty(0, np.int32)]
        for start in range(0, len(texts), _ENCODINGS_PER_BATCH):
            raw_texts = texts[start : start + _ENCODINGS_PER_BATCH].to_pylist()
            strings = [text.decode(errors="replace") for text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), np.concatenate(ids)
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in concatenated groups to amortize the tokenizer's per-string overhead.

        Fragments are concatenated only at guaranteed pre-token boundaries. Token byte lengths are
        then used to recover the offset of each fragment's ids.
        """
        decoded = [
            fragment.decode(errors="replace") for fragment in fragments.to_pylist()
        ]
        data, offsets = get_string_buffers(pa.array(decoded, pa.string()))
        is_merged = np.zeros(len(offsets), bool)
        is_merged[1:-1] = _find_pre_token_boundaries(data)[offsets[1:-1] - 1]
        is_merged[::_FRAGMENTS_PER_ENCODING] = False
        ids = self._encode_whole(to_binary_array(data, offsets[~is_merged])).flatten()
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    @cached_property
    def _encode_once(self) -> MemoCache:
        return MemoCache(self._encode_fragments)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already uses all cores.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed ByteLevel boundaries, where splitting changes no tokens."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible_ascii = (data > ord(" ")) & (data < 0x7F)
    # No whitespace character starts with one of these bytes.
    starts_non_space = is_visible_ascii | ((data >= 0xC3) & (data <= 0xDF))
    ends_non_space = is_visible_ascii.copy()
    ends_non_space[1:] |= (
        starts_non_space[:-1] & ~is_visible_ascii[:-1] & (data[1:] >> 6 == 2)
    )
    is_newline = data == ord("\n")

    after_word = is_letter[:-1] & is_visible_ascii[1:] & ~is_letter[1:]
    before_whitespace = ends_non_space[:-1] & (is_newline[1:] | (data[1:] == ord(" ")))
    is_boundary = after_word | before_whitespace
    is_boundary[1:] |= ends_non_space[:-2] & is_newline[1:-1] & starts_non_space[2:]
    return is_boundary

"""Pack texts into blocks and select the suffixes that represent all windows in a block.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its
minimizer: the seed (a shorter substring) with the lowest hash. Equal windows have their anchors at
the same offset, and about fourteen adjacent 50-byte windows share one anchor. Sorting only the
suffixes that start at anchors is therefore enough to group all equal windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)

BLOCK_SCHEMA = "pieces binary, text binary"

# A piece is a whole text or a slice of one. `offset` is its byte offset in the source document.
PIECE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("offset", "<i8"), ("size", "<i8")]
)

# A suffix represents `windows` consecutive windows from `start`, and begins at `start + lead`.
SUFFIX_DTYPE = np.dtype([("start", "<i4"), ("lead", "<i2"), ("windows", "<i2")])

# Select anchors for this many windows at a time so the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)


@dataclass(frozen=True)
class WindowLayout:
    """Byte lengths derived from the `window` length."""

    window: int

    def __post_init__(self) -> None:
        if not 16 <= self.window <= 480:
            raise ValueError(
                "the least length of a repeat must be from 16 to 480 bytes"
            )

    @property
    def seed(self) -> int:
        """Seed length. At about half a window, chance matches are rare and anchors stay sparse."""
        return self.window // 16 * 8

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.seed

    @property
    def key(self) -> int:
        """Length of a sort key returned by `Block.keys`."""
        return self.window + self.reach + 2


def pack_blocks(
    geometry: WindowLayout, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, text_hash, text) rows into blocks of about `block_bytes` and compress them.

    A text that crosses a block boundary is split with overlap, so each window is in one block.
    """
    pieces, texts, free_bytes = [], [], block_bytes

    def build_block() -> pa.RecordBatch:
        metadata = np.array(pieces, PIECE_DTYPE).tobytes()
        compressed = zstandard.compress(b"\0".join(texts), 6)
        return pa.record_batch({"pieces": [metadata], "text": [compressed]})

    for batch in batches:
        for doc_id, text_hash, text in zip(*batch.to_pydict().values(), strict=True):
            offset = 0
            while (
                num_windows := min(free_bytes, len(text) - offset - geometry.window + 1)
            ) > 0:
                texts.append(text[offset : offset + num_windows + geometry.window - 1])
                pieces.append((doc_id, text_hash, offset, len(texts[-1])))
                offset = offset + num_windows
                free_bytes = free_bytes - len(texts[-1])
                if free_bytes <= 0:
                    yield build_block()
                    pieces, texts, free_bytes = [], [], block_bytes
    if pieces:
        yield build_block()


def get_piece_offsets(pieces: np.ndarray) -> np.ndarray:
    """Return each piece's start offset in its block, allowing for one-byte separators."""
    return sizes_to_offsets(pieces["size"] + 1)[:-1]


class Block:
    """A decompressed row of `pack_blocks` output."""

    def __init__(self, geometry: WindowLayout, pieces: bytes, text: bytes):
        self.geometry = geometry
        self._pieces = np.frombuffer(pieces, PIECE_DTYPE)
        self._starts = get_piece_offsets(self._pieces)
        padded = (
            bytes(geometry.reach) + zstandard.decompress(text) + bytes(geometry.window)
        )
        self._surroundings = sliding_window_view(
            np.frombuffer(padded, np.uint8), geometry.key - 2
        )
        # View the eight bytes starting at each text position as one uint64.
        self._words = np.ndarray(
            len(padded) - geometry.reach - 7, "<u8", padded, geometry.reach, 1
        )

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the ID of the document containing each position."""
        return self._pieces["doc_id"][
            np.searchsorted(self._starts, positions, "right") - 1
        ]

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` bytes starting at each position."""
        return mix64(self._rough_hashes(positions, length))

    def _rough_hashes(self, positions: np.ndarray | slice, length: int) -> np.ndarray:
        hashes = np.uint64(length)
        for offset in [*range(0, length - 8, 8), length - 8]:
            words = self._words[offset:][positions]
            hashes = ((hashes >> 29) ^ hashes ^ words) * 0x9E3779B97F4A7C15
        return hashes

    def suffixes(self) -> np.ndarray:
        """Return the suffixes at the anchors. Each window of each piece belongs to exactly one."""
        window = self.geometry.window
        seeds_per_window = self.geometry.reach + 1
        last_window_starts = self._starts + self._pieces["size"] - window
        anchors = np.empty(last_window_starts[-1] + 1, np.int32)
        for chunk_start in range(0, len(anchors), _CHUNK_SIZE):
            num_seeds = (
                min(_CHUNK_SIZE, len(anchors) - chunk_start) + seeds_per_window - 1
            )
            hashes = self._rough_hashes(
                slice(chunk_start, chunk_start + num_seeds), self.geometry.seed
            )
            minima = (hashes & ~_POSITION_MASK) | np.arange(num_seeds, dtype=np.uint64)
            covered = 1
            while step := min(covered, seeds_per_window - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            anchors[chunk_start : chunk_start + _CHUNK_SIZE] = (
                minima & _POSITION_MASK
            ) + chunk_start
        anchors[
            concat_ranges(
                last_window_starts[:-1] + 1,
                np.full(len(last_window_starts) - 1, window),
            )
        ] = -1

        bounds = find_run_offsets(anchors)
        starts = bounds[:-1]
        suffixes = np.rec.fromarrays(
            [starts, anchors[starts] - starts, np.diff(bounds)], SUFFIX_DTYPE
        )
        return np.asarray(suffixes[anchors[starts] >= 0])

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a byte matrix with one sort key per suffix.

        A key holds the suffix truncated to the bytes its windows cover, then the bytes before the
        anchor in reverse order, then the minimum and maximum distance from a window start to the
        anchor. Equal keys therefore imply that all of their windows are equal.
        """
        window = self.geometry.window
        reach = self.geometry.reach
        max_lead = suffixes["lead"]
        min_lead = suffixes["lead"] - suffixes["windows"] + 1
        context = self._surroundings[suffixes["start"] + max_lead]
        columns = np.arange(window, dtype=np.int16)
        keys = np.empty((len(suffixes), self.geometry.key), np.uint8)
        keys[:, :window] = context[:, reach:] * (columns < window - min_lead[:, None])
        keys[:, window:-2] = context[:, reach - 1 :: -1] * (
            columns[:reach] < max_lead[:, None]
        )
        keys[:, -2], keys[:, -1] = min_lead, max_lead
        return keys


def expand_suffix_windows(suffixes: np.ndarray) -> np.ndarray:
    """Expand `suffixes` into one suffix per window."""
    expanded = np.zeros(suffixes["windows"].sum(), SUFFIX_DTYPE)
    expanded["start"], expanded["windows"] = (
        concat_ranges(suffixes["start"], suffixes["windows"]),
        1,
    )
    return expanded

"""Shared NumPy and Arrow helpers that operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all `columns`, plus the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_over_runs(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run with `operation` and repeat the result for every element of the run."""
    return np.repeat(operation.reduceat(values, offsets[:-1]), np.diff(offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values`, split at the element `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate `lists` into one list per group, as delimited by `group_offsets`."""
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets[group_offsets] - offsets[0], lists.flatten()
    )


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return a flat array of fragments with each text's offsets into it.

    `find_boundaries` takes bytes and flags, for each but the first, whether it starts a fragment.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer columns `keys` so that no group spans two tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        table = pa.Table.from_batches(buffered)
        last_group_start = find_run_offsets(*(table[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start:
            yield table[:last_group_start]
            buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


class MemoCache:
    """Memoize a vectorized function of byte strings, caching one result per distinct string.

    When the cached strings exceed `capacity` bytes, the newest entries are evicted down to about
    half the capacity. The oldest are retained because frequent words tend to appear early.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 14 * 2**20
    ):
        self._function = function
        self._capacity = capacity
        self._strings = pa.array([], pa.binary())
        self._results = function(self._strings)

    def __call__(self, strings: pa.Array) -> pa.Array:
        num_cached = len(self._strings)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._strings, strings]))
        results = pa.concat_arrays(
            [self._results, self._function(encoded.dictionary[num_cached:])]
        )
        num_retained = len(results)
        if encoded.dictionary.nbytes > self._capacity:
            num_retained = (
                num_retained * self._capacity // (2 * encoded.dictionary.nbytes)
            )
        self._strings, self._results = (
            encoded.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(encoded.indices[num_cached:])


class UnionFind:
    """Union-find over `range(size)`. `roots` maps each element to the smallest in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every `i`."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

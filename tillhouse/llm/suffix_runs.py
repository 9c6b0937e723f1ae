"""Front coding and loser-tree merging for sorted runs of fixed-width byte strings.

The method is from Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting"
(IPDPS 2020). Each string is stored as the length of its longest common prefix (LCP) with the
previous string, plus the remaining tail. The merge works directly on this encoding, so it never
reads a known prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Sentinel for an exhausted run. Its LCP is below that of any string, so it loses every comparison.
_EXHAUSTED = (-1, 0)


class SortedRun(NamedTuple):
    """Front-coded sorted strings: LCP lengths in `common`, and the concatenated `tails`."""

    common: np.ndarray
    tails: bytes


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    rows = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")
    return np.argsort(rows[:, 0], kind="stable")


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.uint16)


def extract_tails(strings: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Concatenate the bytes that follow each row's common prefix."""
    return strings[np.arange(strings.shape[1], dtype=np.uint16) >= lcps[:, None]]


def decode_runs(runs: Sequence[SortedRun], width: int) -> np.ndarray:
    """Decode the runs, in order, into a byte matrix with one string per row."""
    lcps = np.concatenate([run.common for run in runs])
    in_tail = np.arange(width, dtype=np.uint16) >= lcps[:, None]
    strings = np.zeros(in_tail.shape, np.uint8)
    strings[in_tail] = np.frombuffer(b"".join(run.tails for run in runs), np.uint8)
    rows = np.arange(len(lcps), dtype=np.int32)
    for column in range(lcps.max(initial=0)):
        in_prefix = lcps > column
        source_rows = np.maximum.accumulate(np.where(in_prefix, 0, rows))
        strings[in_prefix, column] = strings[source_rows[in_prefix], column]
    return strings


def _iter_entries(run: SortedRun, width: int) -> Iterator[tuple[int, int]]:
    """Yield each string's LCP length and tail. Equal-length tails compare as integers."""
    tails, end = run.tails, 0
    for lcp in run.common.tolist():
        start, end = end, end + width - lcp
        yield lcp, int.from_bytes(tails[start:end], "big")


def merge_runs(runs: Sequence[SortedRun], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of `decode_runs`, and the LCP lengths in that order.

    Each tree node holds the loser of its last comparison, front-coded against the winner. All
    nodes on the path of the last emitted string are therefore coded against the same string as its
    successor in the run. The string with the longer LCP sorts first, so tails are compared only on
    a tie, after which the loser is re-encoded with a shorter tail.
    """
    iterators = [_iter_entries(run, width) for run in runs]
    losers: list[tuple[int, int, int] | None] = [None] * len(runs)
    tail_masks = [(1 << 8 * num_bytes) - 1 for num_bytes in range(width + 1)]

    def advance(leaf: int) -> tuple[int, int] | None:
        """Push a run's next string up the tree. During setup, it may stop at an empty node."""
        lcp, tail = next(iterators[leaf], _EXHAUSTED)
        node = leaf + len(iterators)
        while node := node >> 1:
            stored = losers[node]
            if stored is None:
                losers[node] = lcp, tail, leaf
                return None
            if stored[0] > lcp:
                losers[node] = lcp, tail, leaf
                lcp, tail, leaf = stored
            elif stored[0] == lcp >= 0:
                _, loser_tail, loser_leaf = stored
                if loser_tail < tail:
                    tail, loser_tail, leaf, loser_leaf = (
                        loser_tail,
                        tail,
                        loser_leaf,
                        leaf,
                    )
                tail_length = ((tail ^ loser_tail).bit_length() + 7) >> 3
                losers[node] = (
                    width - tail_length,
                    loser_tail & tail_masks[tail_length],
                    loser_leaf,
                )
        return lcp, leaf

    lcp, leaf = [advance(leaf) for leaf in range(len(runs))][-1]
    winners, lcps = array("i"), array("H")
    while lcp >= 0:
        winners.append(leaf)
        lcps.append(lcp)
        lcp, leaf = advance(leaf)

    order = np.empty(len(winners), np.int64)
    order[np.argsort(winners, kind="stable")] = np.arange(len(winners))
    return order, np.array(lcps)

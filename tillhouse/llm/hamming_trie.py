"""Link 64-bit codes within a small Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs. Each pair tracks the Hamming distance between its two prefixes
and is pruned when that distance exceeds the error budget.

The budget grows with depth. If two codes within distance k are split into k + 1 blocks, some
rotation of the blocks has no error in its first block, at most one in its first two, and so on
(Qin and Xiao, "Pigeonring", VLDB 2018). One trie is therefore built per rotation. Within the first
block a node is paired only with itself, which lets Spark distribute the subtrees across tasks.

A *cell* is a pair of nodes and the codes under them. Spark splits cells until they are small enough
for one task, and tasks traverse the remaining levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode, lit

from tillhouse.llm.arrays import (
    UnionFind,
    sizes_to_offsets,
    find_run_offsets,
    rebatch_by_group,
)
from tillhouse.llm.workers import prepare
from tillhouse.operators.joins import union_all
from tillhouse.sinks.scratch import materialize

MAX_CELL_SIZE = 200_000

# `node` is the smaller of a cell's two prefixes, and `flips` is their XOR.
_CELL_KEYS = ["depth", "rotation", "flips", "node"]
_LEVELS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 2**16


def find_hamming_edges(
    codes: DataFrame, max_distance: int, cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges (`code`, `other`) spanning the graph that links codes within `max_distance`.

    `codes` must have distinct values in its `code` column and is read more than once. Each task
    reduces its edges to a spanning forest, so a dense cluster never emits all of its pairs.
    `cell_size` limits how many codes a task holds at once and does not affect the components.
    """
    if not 0 <= max_distance < 64 or cell_size < 2:
        raise ValueError("max_distance must be from 0 to 63, and cell_size at least 2")
    prepare(codes.sparkSession)
    block_starts = [
        64 * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    budgets = (np.searchsorted(block_starts, np.arange(64), "right") - 1).tolist()
    rotated_df = codes.select(
        "code", explode(lit(block_starts)).alias("rotation")
    ).selectExpr(
        "shiftleft(code, rotation) | shiftrightunsigned(code, 64 - rotation) AS code",
        "rotation",
        "0L AS flips",
    )
    cells = union_all(_partition_into_cells(rotated_df, budgets, cell_size))
    return (
        cells.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "code")
        .mapInArrow(partial(_find_cell_edges, budgets), "code long, other long")
    )


def _partition_into_cells(
    df: DataFrame, budgets: list[int], cell_size: int
) -> Iterator[DataFrame]:
    """Descend from the first block, yielding cells within `cell_size` and splitting the rest."""
    depth = budgets.count(0)
    while True:
        prefix = f"shiftrightunsigned(code, {64 - depth})"
        df = df.selectExpr(
            "*", f"{depth} AS depth", f"least({prefix}, {prefix} ^ flips) AS node"
        )
        oversized_cells = materialize(
            df.groupBy(*_CELL_KEYS).count().filter(col("count") > cell_size)
        )
        if oversized_cells.isEmpty():
            yield df
            return
        yield df.join(oversized_cells, _CELL_KEYS, "left_anti")
        levels = min(_LEVELS_PER_SHUFFLE, 64 - depth)
        depth += levels
        min_flips = f"shiftleft(flips, {levels})"
        children = df.join(oversized_cells, _CELL_KEYS, "left_semi").selectExpr(
            "code",
            "rotation",
            f"explode(sequence({min_flips}, {min_flips} + {2**levels - 1})) AS flips",
        )
        df = materialize(children.filter(bit_count("flips") <= budgets[depth - 1]))


def _find_cell_edges(
    budgets: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(batches, _CELL_KEYS):
        depth, rotation, flips, node, codes = (
            cells[name].to_numpy().astype(np.uint64) for name in [*_CELL_KEYS, "code"]
        )
        cell_offsets = find_run_offsets(depth, rotation, flips, node)
        start, end = cell_offsets[:-1], cell_offsets[1:]
        node_offsets = find_run_offsets(depth, rotation, flips, codes >> (64 - depth))
        middle = node_offsets[np.searchsorted(node_offsets, start) + 1]
        distances = np.bitwise_count(flips[start])
        pairs = np.stack(
            [start, middle, np.where(distances, middle, start), end, distances]
        )

        forest = UnionFind(len(codes))
        for level in np.unique(depth).tolist():
            for left, right in traverse_node_pairs(
                codes, pairs[:, depth[start] == level], level, budgets
            ):
                forest.link(left, right)
        unrotated = ((codes >> rotation) | (codes << (64 - rotation) % 64)).astype(
            np.int64
        )
        non_roots = np.flatnonzero(forest.roots != np.arange(len(codes)))
        yield pa.record_batch(
            {"code": unrotated[non_roots], "other": unrotated[forest.roots[non_roots]]}
        )


def traverse_node_pairs(
    codes: np.ndarray, pairs: np.ndarray, depth: int, budgets: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs from `depth` to the leaves and yield the indices of matching codes.

    The trie is implicit: a node is a range of the sorted `codes`. Each column of `pairs` holds the
    start and end of two nodes and the Hamming distance between their prefixes. `budgets` holds the
    maximum distance allowed after each level.
    """

    @cache
    def bit_prefix_sums(level: int) -> np.ndarray:
        return sizes_to_offsets((codes >> (63 - level)) & 1).astype(np.int32)

    def split_nodes(
        start: np.ndarray, end: np.ndarray, level: int
    ) -> list[list[np.ndarray]]:
        middle = end - (bit_prefix_sums(level)[end] - bit_prefix_sums(level)[start])
        return [[start, middle], [middle, end]]

    stack = [(depth, pairs.astype(np.int32))]
    while stack:
        level, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # A node with one code never branches, so a pair of such nodes is compared directly.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(codes[left] ^ codes[right]) <= budgets[-1]
        )
        yield left[is_match], right[is_match]

        a_start, a_end, b_start, b_end, distances = pairs[
            :, ~is_leaf_pair & (b_start < b_end)
        ]
        if not len(distances):
            continue
        a, b = split_nodes(a_start, a_end, level), split_nodes(b_start, b_end, level)
        pairs = np.hstack(
            [[*a[i], *b[j], distances + (i != j)] for i in (0, 1) for j in (0, 1)]
        )
        a_start, a_end, b_start, b_end, distances = pairs
        non_empty = (a_start < a_end) & (b_start < b_end)
        pairs = pairs[
            :, non_empty & (a_start <= b_start) & (distances <= budgets[level])
        ]
        for offset in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((level + 1, pairs[:, offset : offset + _PAIRS_PER_BATCH]))

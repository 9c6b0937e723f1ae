"""Learned binary codes and multi-index hashing for searching a single shard of vectors.

Codes use iterative quantization (Gong and Lazebnik, CVPR 2011). The search follows Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012). If two codes
of m substrings differ in at most r bits, at least one substring differs in at most r // m bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets
from tillhouse.llm.vectors import CosineSimilarity, directions, row_norms

_ITERATIONS = 25
# Query batches are sized to cover about this many possible (query, vector) pairs.
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors as sign bits after normalizing, subtracting `centre` and applying `rotation`."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int, seed: int) -> BinaryQuantizer:
        """Learn the rotation that minimizes the sample's binary quantization error.

        Projects onto the top principal axes if there are fewer bits than dimensions, and into a
        higher-dimensional space if there are more.
        """
        unit_vectors = directions(sample)
        centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        centred = unit_vectors - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -num_bits:]
        projected = centred @ axes
        rotation = _orthonormalize(
            np.random.RandomState(seed).normal(size=(axes.shape[1], num_bits))
        )
        for _ in range(_ITERATIONS):
            rotation = _orthonormalize(projected.T @ np.sign(projected @ rotation))
        return cls(centre, axes @ rotation)

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's binary code, packed into 64-bit words."""
        signs = (directions(matrix) - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view("<i8")

    def radius(
        self, queries: np.ndarray, cosines: np.ndarray, recall: float
    ) -> np.ndarray:
        """Estimate the Hamming radius covering a vector at each cosine with probability `recall`.

        Each bit differs with probability angle / pi, with the angle measured from the centre.
        """
        num_bits = self.rotation.shape[1]
        centred_norms = row_norms(directions(queries) - self.centre)
        flip_prob = (
            np.arccos(np.clip(1 - (1 - cosines) / centred_norms**2, -1, 1)) / np.pi
        )
        margin = NormalDist().inv_cdf(recall) * np.sqrt(
            num_bits * flip_prob * (1 - flip_prob)
        )
        return np.minimum(np.ceil(num_bits * flip_prob + margin), num_bits)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows."""
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


class MultiIndex:
    """One hash table per code substring, with substring widths chosen to keep buckets small."""

    def __init__(self, codes: np.ndarray):
        num_bits = 64 * codes.shape[1]
        width = max(len(codes).bit_length() - 1, 4)
        self._substrings = np.array_split(np.arange(num_bits), -(-num_bits // width))
        self._tables = []
        for bit_positions, keys in zip(self._substrings, self.keys(codes), strict=True):
            bucket_sizes = np.bincount(keys, minlength=2 ** len(bit_positions))
            popcounts = np.bitwise_count(np.arange(len(bucket_sizes)))
            self._tables.append(
                (
                    np.argsort(keys),
                    sizes_to_offsets(bucket_sizes),
                    bucket_sizes,
                    popcounts,
                )
            )

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the integer value of each substring, indexed by table and code."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return np.array(
            [bits[:, cols] @ (1 << np.arange(len(cols))) for cols in self._substrings]
        )

    def probe(self, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and code indices of the candidate pairs at `radius`.

        Each radius widens one table's search by one bit. Radii 0 to r cover all codes within r bits.
        """
        num_flips, table_idx = divmod(radius, len(self._tables))
        rows, offsets, bucket_sizes, popcounts = self._tables[table_idx]
        probe_keys = keys[table_idx][:, None] ^ np.flatnonzero(popcounts == num_flips)
        hit_counts = bucket_sizes[probe_keys]
        query_idx = np.repeat(np.arange(len(probe_keys)), hit_counts.sum(axis=1))
        return (
            query_idx,
            rows[concat_ranges(offsets[probe_keys].ravel(), hit_counts.ravel())],
        )


class SearchParams(NamedTuple):
    """Number of neighbours, target recall and maximum Hamming radius for a search."""

    k: int
    recall: float
    widest: int


class Shard:
    """A shard of vectors with their binary codes and multi-index. Row order breaks ties."""

    def __init__(
        self,
        quantizer: BinaryQuantizer,
        ids: np.ndarray,
        matrix: np.ndarray,
        codes: np.ndarray,
    ):
        self._coder = quantizer
        self._ids = ids
        self._matrix = matrix
        self._index = MultiIndex(codes)
        self._words = codes.T.astype(np.uint64, order="C")

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        params: SearchParams,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine scores of each query's top k, padded with -inf scores.

        The search radius grows until it is likely to cover any vector that beats both the query's
        current k-th score and its `min_scores` bound from earlier searches. Candidates within the
        radius are ranked by exact cosine similarity.
        """
        k, recall, max_radius = params
        top_rows = np.zeros((len(queries), k), int)
        top_scores = np.full((len(queries), k), -np.inf)
        codes = self._coder.codes(queries)
        similarity = CosineSimilarity(queries, self._matrix)
        keys = self._index.keys(codes)
        words = codes.T.astype(np.uint64, order="C")
        search_radii = self._coder.radius(queries, min_scores, recall)
        batch_size = _PAIRS_PER_BATCH // len(self._ids) + 1
        for start in range(0, len(queries), batch_size):
            active = np.arange(start, min(start + batch_size, len(queries)))
            unvisited = query_ids[active, None] != self._ids
            for radius in range(max_radius + 1):
                if not len(active := active[search_radii[active] >= radius]):
                    break
                query_idx, row_idx = self._index.probe(keys[:, active], radius)
                query_idx = active[query_idx]
                in_radius = (
                    _hamming_distances(words, query_idx, self._words, row_idx)
                    <= search_radii[query_idx]
                )
                query_idx = query_idx[in_radius]
                row_idx = row_idx[in_radius]
                is_new = unvisited[query_idx - start, row_idx]
                query_idx = query_idx[is_new]
                row_idx = row_idx[is_new]
                unvisited[query_idx - start, row_idx] = False
                updated = self._keep_best(
                    top_rows,
                    top_scores,
                    query_idx,
                    row_idx,
                    similarity(query_idx, row_idx),
                )
                thresholds = np.maximum(top_scores[updated, -1], min_scores[updated])
                search_radii[updated] = self._coder.radius(
                    queries[updated], thresholds, recall
                )
        return top_rows, top_scores

    def _keep_best(
        self,
        top_rows: np.ndarray,
        top_scores: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Merge candidates into `top_rows` and `top_scores` in place; return the affected queries."""
        qualifies = scores >= top_scores[query_idx, -1]
        k = top_rows.shape[1]
        updated = np.unique(query_idx[qualifies])
        query_idx = np.concatenate([query_idx[qualifies], np.repeat(updated, k)])
        row_idx = np.concatenate([row_idx[qualifies], top_rows[updated].ravel()])
        scores = np.concatenate([scores[qualifies], top_scores[updated].ravel()])
        # Deduplicate by vector ID within each query, keeping the highest score.
        by_id = np.lexsort((-scores, self._ids[row_idx], query_idx))
        scores[
            np.delete(
                by_id,
                find_run_offsets(query_idx[by_id], self._ids[row_idx[by_id]])[:-1],
            )
        ] = -np.inf
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        top_rows[updated], top_scores[updated] = row_idx[top_k], scores[top_k]
        return updated


def _hamming_distances(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    distances = np.zeros(len(a_rows), np.int16)
    for a_word, b_word in zip(a, b, strict=True):
        distances += np.bitwise_count(a_word[a_rows] ^ b_word[b_rows])
    return distances

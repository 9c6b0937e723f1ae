"""Embedding validation and double-precision cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Gather rows in batches of about this many values so they fit in the CPU cache.
_VALUES_PER_BATCH = 2**16


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a nonzero embedding whose components are all finite."""
    return vectors_df.filter("""vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))""")


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to rescaled rows of a float64 matrix, zero-padding shorter ones."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Power-of-two scaling preserves cosine similarity and avoids overflow or underflow in squares.
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def directions(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    return matrix / row_norms(matrix)[:, None]


class CosineSimilarity:
    """Cosine similarity of row pairs from two matrices. Equal rows give bit-identical results."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left, self._right = left, right
        self._left_norms = row_norms(left)
        self._right_norms = row_norms(right)

    def __call__(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        dot_products = np.empty(len(left_indices))
        step = _VALUES_PER_BATCH // self._left.shape[1] + 1
        for batch in (
            slice(start, start + step) for start in range(0, len(dot_products), step)
        ):
            left = self._left[left_indices[batch]]
            right = self._right[right_indices[batch]]
            dot_products[batch] = np.einsum("ij,ij->i", left, right)
        return dot_products / (
            self._left_norms[left_indices] * self._right_norms[right_indices]
        )

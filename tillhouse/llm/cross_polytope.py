"""Cross-polytope LSH: randomly rotate a vector and hash it to the nearest signed axis.

The method is from Andoni et al., "Practical and Optimal LSH for Angular Distance" (NeurIPS 2015).
Each rotation is approximated by three rounds of random sign flips and a fast Hadamard transform.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import product
from math import ceil, inf, log, prod, sqrt

import numpy as np

from tillhouse.llm import vectors

# Rotated coordinates per hash. Fixed so that collision probability is independent of dimension.
_AXES = 64
_VECTORS_PER_BATCH = 64

# Approximate cost, in probes, of shuffling a vector to a bucket where it collides with another.
_PROBES_PER_COLLISION = 32
_MAX_HASHES = 7


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along axis 0 (length a power of two)."""
    values = np.array(values, order="C")
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(2**level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return values


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with `tables` tables, `hashes` hashes per key and `probes` probes per table.

    Two unrelated vectors collide in a given table with probability `1 / 128**hashes`.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.tables, self.hashes, self.probes) < 1 or self.probes > _AXES:
            raise ValueError(f"it takes a table, a hash and from 1 to {_AXES} probes")
        if (2 * _AXES) ** self.hashes * self.tables >= 2**63:
            raise ValueError("so many hashes do not fit a bucket's 64-bit number")

    @classmethod
    def suited_to(
        cls, cosine: float, num_vectors: int, miss_rate: float = 1e-6
    ) -> CrossPolytopeHash:
        """Choose the cheapest parameters that meet `miss_rate` for pairs at similarity `cosine`.

        Key length grows with `num_vectors` to keep random collisions rare and cost nearly linear.
        Longer keys use more tables, so recall is maintained at every dataset size.
        """
        best, min_cost = None, inf
        for hashes in range(1, _MAX_HASHES + 1):
            tables = ceil(
                log(miss_rate)
                / log(1 - _estimate_collision_probability(cosine, hashes))
            )
            cost = tables * (
                1 + _PROBES_PER_COLLISION * num_vectors / (2 * _AXES) ** hashes
            )
            if cost > min_cost:
                break
            best, min_cost = cls(tables, hashes), cost
        return best

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables, probes).

        The first probe is the vector's home bucket; the rest are the buckets next most likely to
        contain its neighbors. A bucket id modulo `tables` gives its table index.
        """
        padded_dim = max(_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        num_rotations = -(-self.tables * self.hashes * _AXES // padded_dim)
        rng = np.random.RandomState(self.seed)
        signs = rng.choice(np.float32([-1, 1]), (3, padded_dim, num_rotations, 1))
        padded = np.zeros((padded_dim, 1, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1], 0] = unit_vectors.T
        bucket_batches = []
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            rotated = padded[..., start : start + _VECTORS_PER_BATCH]
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips)
            coordinates = rotated.T.reshape(rotated.shape[2], -1, _AXES)
            hash_inputs = coordinates[:, : self.tables * self.hashes]
            bucket_batches.append(
                self._probe(hash_inputs.reshape(-1, self.tables, self.hashes, _AXES))
            )
        return np.concatenate(bucket_batches)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return bucket ids for the lowest-loss combinations of each hash's nearest axes."""
        magnitudes, axes = np.abs(rotated), []
        for _ in range(self.probes):
            axes.append(magnitudes.argmax(axis=-1, keepdims=True))
            np.put_along_axis(magnitudes, axes[-1], -1, axis=-1)
        axes = np.concatenate(axes, axis=-1)
        values = np.take_along_axis(rotated, axes, axis=-1)
        vertices = 2 * axes + (values < 0)
        losses = (abs(values[..., :1]) - abs(values)) ** 2

        # The product of a combination's ranks counts those at least as good in every hash.
        # If it exceeds `probes`, the combination cannot be among the top `probes`.
        combinations = product(range(1, self.probes + 1), repeat=self.hashes)
        ranks = (
            np.array([combo for combo in combinations if prod(combo) <= self.probes])
            - 1
        )
        hash_idx = np.arange(self.hashes)
        keys = vertices[:, :, hash_idx, ranks] @ (2 * _AXES) ** hash_idx
        best = np.argsort(losses[:, :, hash_idx, ranks].sum(axis=-1), kind="stable")[
            ..., : self.probes
        ]
        return (
            np.take_along_axis(keys, best, -1) * self.tables
            + np.arange(self.tables)[:, None]
        )


@cache
def _estimate_collision_probability(cosine: float, hashes: int) -> float:
    """Simulate the per-table collision probability at `cosine`, which has no closed form."""
    first, noise = map(
        vectors.directions, np.random.RandomState(0).normal(size=(2, 1024, _AXES))
    )
    orthogonal = vectors.directions(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    second = cosine * first + sqrt(1 - cosine**2) * orthogonal
    a, b = map(CrossPolytopeHash(hashes=hashes).buckets, (first, second))
    collisions = ((a == b[..., :1]) | (b == a[..., :1])).any(axis=2)
    return (collisions.sum() + 1) / (collisions.size + 2)

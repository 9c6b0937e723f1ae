"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1 with one table read per lookup.

Uses hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009). Keys are hashed into
small buckets, and each bucket stores a pilot, a seed that hashes its keys to free slots. Single-key
buckets store their slot directly, encoded as a negative pilot. The table uses 16 bits per key.

Unknown keys also map to a slot, so callers must verify the entry stored there.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(num_keys: int) -> int:
    """Return the number of buckets for `num_keys` keys."""
    return num_keys // 2 + 1


def buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each 64-bit key in a table of `num_keys` keys."""
    return (mix64(keys) % pilot_count(num_keys)).astype(np.int64)


def displace(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Compute each key's slot from its corresponding pilot."""
    hashed = mix64(mix64(keys) + mix64(pilots + 1)) % max(num_keys, 1)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def lookup_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Look up each key's slot, given all `pilots` of a table of `num_keys` keys."""
    return displace(keys, pilots[buckets(keys, num_keys)], num_keys)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct 64-bit `keys` to slots without collisions."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_ids = buckets(keys, num_keys)
    bucket_sizes = np.bincount(bucket_ids, minlength=pilot_count(num_keys))
    grouped_keys = keys[np.argsort(bucket_ids, kind="stable")]
    offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    slot_owners = np.full(num_keys, -1)

    # Place the largest buckets first, while most slots are free. Batch buckets of equal size.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        for pilot in count():
            if not len(pending):
                break
            pilots[pending] = pilot
            bucket_keys = grouped_keys[offsets[pending, None] + np.arange(bucket_size)]
            pending = pending[
                ~_claim_slots(
                    displace(bucket_keys, pilots[pending, None], num_keys), slot_owners
                )
            ]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(slot_owners < 0)
    return pilots


def _claim_slots(requested_slots: np.ndarray, slot_owners: np.ndarray) -> np.ndarray:
    """Claim all or none of each row's slots in `slot_owners`; return a mask of successful rows."""
    succeeded = (slot_owners[requested_slots] < 0).all(axis=1)
    candidate_slots = requested_slots[succeeded]
    claim_ids = np.arange(candidate_slots.size).reshape(candidate_slots.shape)
    slot_owners[candidate_slots] = claim_ids
    acquired = slot_owners[candidate_slots] == claim_ids
    all_acquired = acquired.all(axis=1)
    slot_owners[candidate_slots[acquired & ~all_acquired[:, None]]] = -1
    succeeded[succeeded] = all_acquired
    return succeeded

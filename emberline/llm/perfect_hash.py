"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from typing import NamedTuple

import numpy as np

from emberline.llm import arrays


class PerfectHash(NamedTuple):
    """Maps ``n`` known 64-bit keys one-to-one to ``0 .. n - 1``. Unknown keys map to an arbitrary slot in that range.

    Each bucket stores either the hash seed for its keys or, for a single key, the bitwise complement of its slot.
    """

    displacements: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        n_slots = len(self.displacements)
        displacement = self.displacements[keys % n_slots]
        return np.where(
            displacement < 0, ~displacement, _seeded_slots(keys, displacement, n_slots)
        )


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build the hash, largest buckets first. Equal-sized buckets try seeds as a batch until no keys collide."""
    n_slots = len(keys)
    if not n_slots or len(np.unique(keys)) < n_slots:
        raise ValueError("A perfect hash needs one or more keys, all different.")
    bucket = (keys % n_slots).astype(np.int64)
    bucket_size = np.bincount(bucket)[bucket]
    displacements = np.zeros(n_slots, np.int64)
    occupied = np.zeros(n_slots, bool)
    for size in range(bucket_size.max(), 1, -1):
        pending = np.flatnonzero(bucket_size == size)
        while len(pending):
            displacements[bucket[pending]] += 1
            slots = _seeded_slots(
                keys[pending], displacements[bucket[pending]], n_slots
            )
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(bucket[pending], bucket[pending[collisions]])
            occupied[slots[~needs_retry]] = True
            pending = pending[needs_retry]
    displacements[bucket[bucket_size == 1]] = ~np.flatnonzero(~occupied)
    return PerfectHash(displacements)


def _seeded_slots(keys: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (
        arrays.mix64(keys + seeds.view(np.uint64) * arrays.GOLDEN_GAMMA) % n_slots
    ).astype(np.int64)

"""Gaussian (2-stable) LSH (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

Inner product search is reduced to nearest neighbour search following Neyshabur and Srebro (2015): rows are scaled
into the unit ball and augmented with one coordinate to reach unit norm; queries are normalised and zero-padded.
"""

from typing import NamedTuple

import numpy as np


class VectorSpace(NamedTuple):
    """The vector dimension and the largest norm among the indexed vectors."""

    dimension: int
    largest_norm: float


class HashTables(NamedTuple):
    """The hash functions of all tables. The arrays are indexed by table and function."""

    space: VectorSpace
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    """A bucket id is the dot product of its slot indices and these, so moving to an adjacent slot is one addition."""

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        scaled = vectors / self.space.largest_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        slots = (
            np.floor(self._positions(augmented, table)).astype(np.int64)
            for table in range(len(self.factors))
        )
        return np.column_stack(
            [table_slots @ factors for table_slots, factors in zip(slots, self.factors)]
        )

    def probes(self, queries: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each query's probe sequence for one table, with the buckets most likely to hold neighbours first.

        A probe perturbs some slots by one step. Its cost is the sum of squared distances from the query to the slot
        boundaries crossed; lower is more likely to hit. Pruning after each hash function preserves the best probes.
        """
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        augmented = np.column_stack(
            [
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )
        slots, offsets = np.divmod(self._positions(augmented, table), 1)
        buckets = (slots.astype(np.int64) @ self.factors[table])[:, None]
        costs = np.zeros((len(queries), 1))
        for offset, factor in zip(offsets.T[:, :, None], self.factors[table]):
            buckets = np.hstack([buckets, buckets - factor, buckets + factor])
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            if costs.shape[1] > n_probes:
                best = np.argpartition(costs, n_probes - 1, axis=1)[:, :n_probes]
                buckets = np.take_along_axis(buckets, best, 1)
                costs = np.take_along_axis(costs, best, 1)
        return np.take_along_axis(buckets, np.argsort(costs, axis=1), 1)

    def _positions(self, augmented: np.ndarray, table: int) -> np.ndarray:
        return augmented @ self.directions[table].T + self.shifts[table]


def generate_hash_tables(
    space: VectorSpace,
    n_tables: int,
    n_functions: int,
    width: float = 1.0,
    seed: int = 0,
) -> HashTables:
    """Generate random LSH tables with the given slot ``width``. With no hash functions, each table has one bucket."""
    rng = np.random.default_rng(seed)
    shape = (n_tables, n_functions)
    directions = rng.standard_normal((*shape, space.dimension + 1)) / width
    return HashTables(
        space, directions, rng.random(shape), rng.integers(1, 1 << 62, shape)
    )

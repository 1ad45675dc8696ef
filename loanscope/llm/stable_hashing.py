"""p-stable locality-sensitive hashing for inner product search, with the multi-probe order of Lv et al. (VLDB 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np


@dataclass(frozen=True)
class HashFamily:
    """LSH family of ``n_tables`` tables, each keyed by ``n_hashes`` Gaussian projections quantized to slots of ``width``.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by an extra component, which is 0 for queries.
    The nearest vector on that sphere has the largest inner product. With no hashes, each table has a single bucket.
    """

    n_dimensions: int
    largest_norm: float
    n_tables: int = 1
    n_probes: int = 1
    n_hashes: int = 0
    width: float = 1.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.largest_norm
        extra_component = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return self._keys(self._slots(scaled, extra_component))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence: for each table, its own bucket, then nearby ones, most likely first."""
        slots = self._slots(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        )
        fractions = slots - np.floor(slots)
        key_deltas = np.where(fractions < 0.5, -1, 1) * self._drawn[2][:, 1:]
        sorted_deltas = np.take_along_axis(
            key_deltas, np.argsort(np.minimum(fractions, 1 - fractions), axis=2), axis=2
        )
        probes = (
            self._keys(slots)[:, :, None]
            + sorted_deltas @ perturbations(self.n_hashes, self.n_probes).T
        )
        return probes.reshape(len(queries), -1)

    @cached_property
    def _drawn(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_hashes)
        projections = rng.standard_normal((self.n_dimensions + 1, *shape))
        return (
            projections,
            rng.random(shape),
            rng.integers(-(2**63), 2**63, (self.n_tables, self.n_hashes + 1)),
        )

    def _slots(self, points: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        projections, offsets, _ = self._drawn
        return (
            np.tensordot(np.column_stack([points, extra_component]), projections, 1)
            / self.width
            + offsets
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Hash the slot numbers with a random linear function, so moving to the next slot adds a constant to the key."""
        coefficients = self._drawn[2]
        return coefficients[:, 0] + (
            np.floor(slots).astype(np.int64) * coefficients[:, 1:]
        ).sum(axis=2)


@lru_cache(maxsize=32)
def perturbations(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the ``n_probes`` perturbation vectors most likely to find a neighbour, starting with the zero vector.

    Column j corresponds to the hash with the j-th nearest slot boundary: 1 crosses that boundary, and -1 the opposite
    one. Success probability decreases with the sum of squared distances to the crossed boundaries, whose expected values
    follow from order statistics.
    """
    candidates = np.zeros((1, 0), np.int64)
    scores = np.zeros(1)
    for rank in range(1, n_hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
        far_cost = 1 - rank / (n_hashes + 1) + near_cost
        scores = np.concatenate([scores, scores + near_cost, scores + far_cost])
        candidates = np.column_stack(
            [np.tile(candidates, (3, 1)), np.repeat([0, 1, -1], len(candidates))]
        )
        best_idx = np.argsort(scores, kind="stable")[:n_probes]
        candidates = candidates[best_idx]
        scores = scores[best_idx]
    return candidates

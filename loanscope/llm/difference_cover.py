"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift below ``PERIOD`` maps both into the cover sample. Two suffixes that share their first
``PERIOD`` bytes can therefore be ordered by a single comparison of sample ranks, regardless of the length of their
common prefix. Only the sample and one bucket of suffixes are sorted at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# Residues whose pairwise differences cover every value modulo the period.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BUCKET_SUFFIXES = 1 << 15

_IS_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = (_IS_COVERED[:, None, :] & _IS_COVERED[None, :, :]).argmax(axis=2)
_SLOT = np.searchsorted(COVER, np.arange(PERIOD))


def sorted_buckets(
    data: np.ndarray, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the bytes ``data`` in consecutive buckets, restricted to positions in ``suffixes``."""
    padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + PERIOD, ">u8", padded, strides=1)
    sample = _CoverSample(uint64_windows, len(data))

    prefixes = uint64_windows[suffixes].astype(np.uint64)
    step = max(bucket_size // 32, 1)
    splitters = np.unique(np.sort(prefixes[::step])[:: bucket_size // step][1:])
    bucket_ids = np.searchsorted(splitters, prefixes, side="right")
    for bucket_id in range(len(splitters) + 1):
        bucket = _PartialOrder.by_prefix(
            uint64_windows, suffixes[bucket_ids == bucket_id]
        )
        while len(tied := bucket.tied_suffixes()):
            pivots = bucket.pivots()
            shifts = _COMMON_SHIFT[tied % PERIOD, pivots % PERIOD]
            bucket.refine(
                np.sign(
                    sample.rank(tied + shifts) - sample.rank(pivots + shifts)
                ).astype(np.int8)
            )
        yield bucket.suffixes


class _CoverSample:
    """Ranks of the suffixes that start at difference cover positions, computed by prefix doubling."""

    def __init__(self, uint64_windows: np.ndarray, n_bytes: int):
        self._n_bytes = n_bytes
        positions = np.add.outer(np.arange(0, n_bytes, PERIOD), COVER).ravel()
        order = _PartialOrder.by_prefix(uint64_windows, positions[positions < n_bytes])
        self._ranks = np.empty(len(positions), np.int64)
        depth = PERIOD
        while True:
            self._ranks[self._index(order.suffixes)] = np.cumsum(order.is_first)
            if not len(tied := order.tied_suffixes()):
                break
            order.refine(self.rank(tied + depth))
            depth *= 2

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the sample rank at each position.

        Positions past the end get decreasing negative ranks, so a suffix sorts before any suffix it is a prefix of.
        """
        sample_ranks = self._ranks.take(self._index(positions), mode="clip")
        return np.where(
            positions < self._n_bytes, sample_ranks, self._n_bytes - 1 - positions
        )

    @staticmethod
    def _index(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _SLOT[positions % PERIOD]


class _PartialOrder:
    """Suffixes sorted into groups of ties, which are refined by additional sort keys until no ties remain."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.suffixes = suffixes[order]
        self.is_first = np.arange(len(suffixes)) == 0
        self._tied = np.arange(len(suffixes))
        self._split(keys[order])

    @classmethod
    def by_prefix(
        cls, uint64_windows: np.ndarray, suffixes: np.ndarray
    ) -> _PartialOrder:
        """Sort by the first ``PERIOD`` bytes."""
        order = cls(suffixes, uint64_windows[suffixes].astype(np.uint64))
        for depth in range(8, PERIOD, 8):
            order.refine(
                uint64_windows[order.tied_suffixes() + depth].astype(np.uint64)
            )
        return order

    def tied_suffixes(self) -> np.ndarray:
        return self.suffixes[self._tied]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle element of its group."""
        starts = np.flatnonzero(self.is_first[self._tied])
        sizes = np.diff(starts, append=len(self._tied))
        return np.repeat(self.suffixes[self._tied[starts + sizes // 2]], sizes)

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split each group by ``keys``, which holds one key per tied suffix."""
        is_first = self.is_first[self._tied]
        group_ids = np.cumsum(is_first)
        is_unsorted = np.zeros(len(keys) + 1, bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_first[1:]]] = True
        target_idx = np.flatnonzero(is_unsorted[group_ids])
        source_idx = target_idx[np.lexsort((keys[target_idx], group_ids[target_idx]))]
        self.suffixes[self._tied[target_idx]] = self.suffixes[self._tied[source_idx]]
        keys[target_idx] = keys[source_idx]
        self._split(keys)

    def _split(self, sorted_keys: np.ndarray) -> None:
        self.is_first[self._tied[1:][sorted_keys[1:] != sorted_keys[:-1]]] = True
        is_first = np.append(self.is_first[self._tied], True)
        self._tied = self._tied[~(is_first[:-1] & is_first[1:])]

"""An ensemble of binary trees stored as flat arrays, for vectorised traversal of a whole batch of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

LEAF = -1

# Number of (tree, row) pairs per sweep, sized so that the working arrays fit in a core's cache.
_SWEEP_BATCH_SIZE = 400_000
# Beyond these limits, per-row traversal is cheaper than splitting bitsets of all rows.
_MAX_SWEEP_DEPTH = 12
_MAX_SWEEP_WIDTH = 128


@dataclass(frozen=True, eq=False)
class Trees:
    """Parallel arrays indexed by node. Rows go to ``yes`` if ``feature`` is below ``cut``, else (or if NaN) to ``no``.

    ``cover`` is the training weight that reached a node and ``gain`` is the loss reduction from its split; traversal
    needs neither. Every ``matrix`` argument has shape ``(n_features, n_rows)``.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    value: np.ndarray | None = None
    cover: np.ndarray | None = None
    gain: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.roots)

    @classmethod
    def constant(cls, value: float) -> Trees:
        """Create a single-leaf tree that always predicts ``value``."""
        zero = np.zeros(1, np.int32)
        return cls(
            zero,
            np.array([LEAF], np.int8),
            np.zeros(1),
            zero,
            zero,
            np.array([value]),
            np.ones(1),
            np.zeros(1),
        )

    def subset(self, tree_ids: slice | np.ndarray) -> Trees:
        return replace(self, roots=self.roots[tree_ids])

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(nodes, tree_ids)`` for each depth, ordered by tree, with each ``yes`` child before its sibling."""
        nodes, tree_ids = self.roots, np.arange(len(self))
        while len(nodes):
            yield nodes, tree_ids
            is_split = self.feature[nodes] != LEAF
            nodes = np.column_stack(
                [self.yes[nodes[is_split]], self.no[nodes[is_split]]]
            ).ravel()
            tree_ids = tree_ids[is_split].repeat(2)

    def truncated(self, depth: int | None) -> Trees:
        """Return the trees pruned so that the nodes at ``depth`` become leaves."""
        if depth is None:
            return self
        feature = self.feature.copy()
        for nodes, _ in islice(self.levels(), depth, depth + 1):
            feature[nodes] = LEAF
        return replace(self, feature=feature)

    def add_leaf_values(self, matrix: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return ``totals`` plus each row's leaf values, added tree by tree so that batching never changes a sum."""
        totals = totals.copy()
        for values in self.look_up(matrix, self.value):
            totals += values
        return totals

    def look_up(
        self, matrix: np.ndarray, node_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each tree in order, yield the entry of ``node_values`` at the leaf that each row reaches."""
        step = _SWEEP_BATCH_SIZE // max(matrix.shape[1], 2**_MAX_SWEEP_DEPTH) + 1
        for start in range(0, len(self), step):
            frontiers, path_codes = self.subset(slice(start, start + step))._sweep(
                matrix
            )
            has_splits = (self.feature[frontiers] != LEAF).any(axis=1)
            for frontier, values, codes, needs_traversal in zip(
                frontiers, node_values[frontiers], path_codes, has_splits, strict=True
            ):
                if needs_traversal:
                    yield node_values.take(
                        self.follow(matrix, frontier.take(codes, mode="wrap"))
                    )
                else:
                    yield values.take(codes, mode="wrap")

    def _sweep(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route all rows through the upper levels. Return, per tree, the node for each path code and each row's code.

        The rows in a node are stored as a bitset, so a split partitions 64 rows in one operation. A row's path code
        has one bit per branch taken from the root down, with 1 for ``no``.
        """
        levels = []
        for nodes, tree_ids in islice(self.levels(), _MAX_SWEEP_DEPTH):
            split_indices = np.flatnonzero(self.feature[nodes] != LEAF)
            if not 0 < len(split_indices) <= _MAX_SWEEP_WIDTH * len(self):
                break
            levels.append(
                (split_indices, nodes[split_indices], tree_ids[split_indices])
            )

        n_rows = matrix.shape[1]
        frontiers = self.roots[:, None]
        path_codes = np.zeros(
            (len(self), n_rows), np.min_scalar_type(2 ** len(levels) - 1)
        )
        bitsets = _pack_bits(np.ones((1, n_rows), bool)).repeat(len(self), axis=0)
        masks_by_level = self._passing_rows(matrix, [splits for _, splits, _ in levels])
        for (split_indices, _, tree_ids), yes_masks in zip(
            levels, masks_by_level, strict=False
        ):
            parents = bitsets[split_indices]
            children = np.empty((len(split_indices), 2, bitsets.shape[1]), np.uint64)
            np.bitwise_and(parents, yes_masks, out=children[:, 0])
            np.bitwise_xor(parents, children[:, 0], out=children[:, 1])
            bitsets = children.reshape(-1, bitsets.shape[1])

            tree_offsets = np.flatnonzero(np.diff(tree_ids, prepend=-1))
            no_branch_bits = np.zeros((len(self), bitsets.shape[1]), np.uint64)
            no_branch_bits[tree_ids[tree_offsets]] = np.bitwise_or.reduceat(
                children[:, 1], tree_offsets
            )
            path_codes += path_codes
            path_codes += np.unpackbits(
                no_branch_bits.view(np.uint8), axis=1, count=n_rows
            )
            next_nodes = np.where(
                self.feature[frontiers] == LEAF,
                frontiers,
                [self.yes[frontiers], self.no[frontiers]],
            )
            frontiers = np.moveaxis(next_nodes, 0, -1).reshape(len(self), -1)
        return frontiers, path_codes

    def _passing_rows(
        self, matrix: np.ndarray, splits_by_level: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """For each level, yield bitmasks of the rows that satisfy each split. Splits are deduplicated across trees."""
        splits = np.concatenate(splits_by_level)
        features = self.feature[splits]
        thresholds = self.cut[splits]
        masks = []
        mask_indices = np.empty(len(splits), np.intp)
        for feature in np.unique(features):
            uses_feature = features == feature
            unique_thresholds = np.unique(thresholds[uses_feature])
            mask_indices[uses_feature] = sum(map(len, masks)) + np.searchsorted(
                unique_thresholds, thresholds[uses_feature]
            )
            masks.append(_pack_bits(matrix[feature] < unique_thresholds[:, None]))
        all_masks = np.concatenate(masks)
        for level in np.split(
            mask_indices,
            np.cumsum([len(level) for level in splits_by_level[:-1]], dtype=int),
        ):
            yield all_masks[level]

    def follow(self, matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Traverse from each row's current node down to a leaf, updating ``nodes`` in place."""
        values = matrix.ravel()
        n_rows = np.intp(matrix.shape[1])
        rows, current = np.arange(len(nodes)), nodes.astype(np.intp)
        while len(
            active := np.flatnonzero((features := self.feature.take(current)) != LEAF)
        ):
            rows, current, features = (
                array.take(active, mode="wrap") for array in (rows, current, features)
            )
            thresholds, yes, no = (
                array.take(current, mode="wrap")
                for array in (self.cut, self.yes, self.no)
            )
            # Use branchless child selection, since a per-row branch would be mispredicted half of the time.
            nodes[rows] = next_nodes = no + (
                values.take(features * n_rows + rows) < thresholds
            ) * (yes - no)
            current = next_nodes.astype(np.intp)
        return nodes


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of ``flags`` into 64-bit words."""
    words = np.zeros((len(flags), flags.shape[1] // 64 + 1), np.uint64)
    packed = np.packbits(flags, axis=1)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words

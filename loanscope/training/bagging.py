"""Gini classification trees: a single tree trained on all rows, or a random forest on bootstrap samples.

The trees are independent, so each pass over the data grows all of them by one level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from loanscope.models.risk_model import MEAN, RiskModel
from loanscope.models.trees import LEAF, Trees
from loanscope.operators.split import SEED
from loanscope.training.blocks import Block
from loanscope.training.grove import (
    N_SUMS,
    SPLIT_DTYPE,
    NodeTable,
    derive_keys,
    build_ensemble,
)
from loanscope.training.learners import Learner, HistogramQuery
from loanscope.training.samples import ProfiledSample

# Indices into a node's sums: bootstrap-weighted payer and defaulter counts, and the distinct row count.
PAYERS, DEFAULTERS, ROWS = range(3)

BALANCED = "balanced"
BALANCED_PER_TREE = "balanced_subs"

_MIN_GAIN = 1e-9
_TREES_PER_LEARNER = 19
# Open nodes beyond these limits are deferred to a later pass.
_MAX_NODES_PER_PASS = 8192
_MAX_CELLS_PER_PASS = 1 << 20

# Poisson bootstrap: an inverse CDF lookup maps a uniform random integer to a row's Poisson(1) draw count.
_RANDOM_BITS = 12
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(8)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
)
_FIRST_IN_BAG_INDEX = int(np.searchsorted(_POISSON_LOOKUP, 1))
# Pack a 1 into the upper 32 bits of each draw count, so the same addition also counts distinct rows.
_PACKED_POISSON_LOOKUP = (_POISSON_LOOKUP + 2**32).astype(np.uint64)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Use one tree and ``randomised=False`` for a plain decision tree.

    Payers have weight 1. ``defaulter_weight`` is a number, 'balanced' to weight both classes equally, or
    'balanced_subs' to balance each bootstrap sample. With ``max_depth=None``, only ``min_leaf_rows`` limits growth.
    """

    n_trees: int = 300
    max_depth: int | None = 12
    min_leaf_rows: int = 30
    defaulter_weight: float | str = 1.0
    randomised: bool = True
    seed: int = SEED
    first_tree: int = 0

    def __post_init__(self):
        if min(self.n_trees, self.min_leaf_rows) < 1 or (
            self.max_depth is not None and self.max_depth < 1
        ):
            raise ValueError("n_trees, max_depth and min_leaf_rows must be positive")

    def parts(self, max_trees: int) -> list[Forest]:
        """Split into sub-forests of at most ``max_trees`` trees that together produce exactly the same forest."""
        return [
            replace(
                self,
                first_tree=self.first_tree + offset,
                n_trees=min(max_trees, self.n_trees - offset),
            )
            for offset in range(0, self.n_trees, max_trees)
        ]

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the forest's node count when fitted on ``n_rows`` rows."""
        return (
            2
            * self.n_trees
            * min(n_rows // self.min_leaf_rows + 1, 2 ** (self.max_depth or 64))
        )

    def learners(self, sample: ProfiledSample) -> list[ForestLearner]:
        return [
            ForestLearner(subforest, sample)
            for subforest in self.parts(_TREES_PER_LEARNER)
        ]

    def model(
        self, name: str, sample: ProfiledSample, learners: list[ForestLearner]
    ) -> RiskModel:
        covers = [learner.settle_values() for learner in learners]
        trees = build_ensemble(
            [learner.grove for learner in learners], sample.cuts, covers
        )
        return RiskModel(name, sample.preparation, trees, MEAN)


@dataclass(frozen=True, eq=False)
class ClassHistogramQuery(HistogramQuery):
    """Query for the class histograms of the nodes in ``asked``, each over its own candidate ``features``.

    ``weights`` holds the defaulter class weight per node; NaN means balance using the node's own class counts.
    """

    min_leaf_rows: int
    bin_counts: np.ndarray
    trees: Trees
    tree_seeds: np.ndarray | None
    asked: np.ndarray
    asked_trees: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        """Histogram shape as (sums, cells), flattened to one cell per (node, feature, bin)."""
        return N_SUMS, int(self.bin_counts[self.features].sum())

    @cached_property
    def _first_cells(self) -> np.ndarray:
        """Start offset of each (node, feature) pair in the flattened histogram."""
        widths = self.bin_counts[self.features]
        return widths.cumsum().reshape(widths.shape) - widths

    def new_tally(self) -> np.ndarray:
        """Create a zeroed accumulator of packed counts, indexed by cell and class."""
        return np.zeros(2 * self.shape[1], np.uint64)

    def count(self, block: Block, margins: np.ndarray, accumulator: np.ndarray) -> None:
        """Accumulate a block's counts with sparse updates, as deep levels have far more cells than a block has rows."""
        node_to_slot = np.full(len(self.trees.feature), -1, np.int32)
        node_to_slot[self.asked] = np.arange(len(self.asked)) - np.searchsorted(
            self.asked_trees, self.asked_trees
        )
        # Encode each row's bin and class as a single integer.
        codes = block.bins * np.uint16(2) + block.labels
        tree_ids = np.unique(self.asked_trees)
        for tree_id, slots in zip(
            tree_ids,
            self.trees.subset(tree_ids).look_up(block.bins, node_to_slot),
            strict=True,
        ):
            node_slice = slice(
                *np.searchsorted(self.asked_trees, [tree_id, tree_id + 1])
            )
            row_indices, packed_counts = self._drawn(block, tree_id, slots >= 0)
            slots = slots.take(row_indices, mode="wrap").astype(np.intp)
            for features, cell_offsets in zip(
                self.features[node_slice].T,
                self._first_cells[node_slice].T,
                strict=True,
            ):
                flat_indices = (features * np.intp(len(block))).take(slots, mode="wrap")
                flat_indices += row_indices
                cells = (2 * cell_offsets).take(slots, mode="wrap")
                cells += codes.take(flat_indices, mode="wrap")
                np.add.at(accumulator, cells, packed_counts)

    def histograms(self, accumulator: np.ndarray) -> np.ndarray:
        payers, payer_rows, defaulters, defaulter_rows = (
            accumulator.astype("<u8", copy=False).view("<u4").reshape(-1, 4).T
        )
        counts = np.array([payers, defaulters, payer_rows + defaulter_rows])
        return counts.astype(np.min_scalar_type(counts.max()), copy=False)

    def _drawn(
        self, block: Block, tree_id: int, in_queried_node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and packed draw counts of the tree's in-bag rows that fall in the queried nodes."""
        if self.tree_seeds is None:
            row_indices = np.flatnonzero(in_queried_node)
            return row_indices, np.full(
                len(row_indices), _PACKED_POISSON_LOOKUP[_FIRST_IN_BAG_INDEX]
            )
        random_values = block.lots(self.tree_seeds[tree_id]) >> np.uint32(
            32 - _RANDOM_BITS
        )
        row_indices = np.flatnonzero(
            in_queried_node & (random_values >= _FIRST_IN_BAG_INDEX)
        )
        return row_indices, _PACKED_POISSON_LOOKUP.take(
            random_values.take(row_indices, mode="wrap"), mode="wrap"
        )

    def choose(self, histograms: np.ndarray) -> np.ndarray:
        """Select the best split per node, skipping empty cells because deep nodes have sparse histograms."""
        cell_offsets = self._first_cells.ravel()
        features_per_node = self.features.shape[1]
        is_candidate = histograms[ROWS] > 0
        is_candidate[cell_offsets] = True
        candidates = np.flatnonzero(is_candidate)
        feature_starts = np.searchsorted(candidates, cell_offsets)
        cumulative_sums = histograms.take(candidates, axis=1, mode="wrap").cumsum(
            axis=1, dtype=float
        )
        preceding_sums = (
            cumulative_sums[:, feature_starts] - histograms[:, cell_offsets]
        )
        left = cumulative_sums - preceding_sums.repeat(
            np.diff(feature_starts, append=len(candidates)), axis=1
        )

        node_starts = feature_starts[::features_per_node]
        sizes = np.diff(node_starts, append=len(candidates))
        sums = left[:, node_starts + sizes - 1]
        right = sums.repeat(sizes, axis=1) - left
        weights = np.where(
            np.isnan(self.weights), _balancing_weight(sums), self.weights
        )
        cell_weights = weights.repeat(sizes)
        gains = (
            _impurity(sums, weights).repeat(sizes)
            - _impurity(left, cell_weights)
            - _impurity(right, cell_weights)
        )
        gains *= np.minimum(left[ROWS], right[ROWS]) >= self.min_leaf_rows
        max_gain_indices = np.flatnonzero(
            gains == np.maximum.reduceat(gains, node_starts).repeat(sizes)
        )
        best = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
        feature_positions = np.searchsorted(feature_starts, best, side="right") - 1

        splits = np.zeros(len(best), SPLIT_DTYPE)
        splits["gain"] = gains[best]
        splits["feature"] = np.where(
            splits["gain"] > _MIN_GAIN, self.features.ravel()[feature_positions], LEAF
        )
        splits["cut"] = candidates[best] - cell_offsets[feature_positions] + 1
        splits["sums"], splits["yes_sums"] = sums.T, left[:, best].T
        return splits


class ForestLearner(Learner):
    """Trains a subset of a forest's trees."""

    def __init__(self, settings: Forest, sample: ProfiledSample):
        super().__init__(sample)
        self.settings = settings
        (keys,) = derive_keys(
            np.array([settings.seed], np.uint64), settings.first_tree + settings.n_trees
        )
        self.grove = NodeTable(keys[settings.first_tree :])
        self._tree_seeds = keys[settings.first_tree :].astype(np.uint32)
        self._asked = np.empty(0, np.intp)

    def ask(self) -> ClassHistogramQuery | None:
        nodes = self.grove.nodes
        open_ids = np.flatnonzero(nodes["is_open"])
        if not len(open_ids):
            return None
        # Select nodes tree by tree within each depth, so each pass routes rows through only a few trees.
        node_ids = open_ids[
            np.lexsort((nodes["tree"][open_ids], nodes["depth"][open_ids]))[
                :_MAX_NODES_PER_PASS
            ]
        ]

        n_features = len(self.sample.cuts)
        features = np.tile(np.arange(n_features, dtype=np.int8), (len(node_ids), 1))
        if self.settings.randomised:
            permutations = derive_keys(~nodes["key"][node_ids], n_features).argsort(
                axis=1
            )
            features = permutations[:, : math.ceil(math.sqrt(n_features))].astype(
                np.int8
            )
        node_ids = node_ids[
            : max(
                self.sample.bin_counts[features]
                .sum(axis=1)
                .cumsum()
                .searchsorted(_MAX_CELLS_PER_PASS),
                1,
            )
        ]
        tree_order = np.argsort(nodes["tree"][node_ids], kind="stable")
        self._asked, features = node_ids[tree_order], features[tree_order]
        tree_ids = nodes["tree"][self._asked]
        return ClassHistogramQuery(
            min_leaf_rows=self.settings.min_leaf_rows,
            bin_counts=self.sample.bin_counts,
            trees=self.grove.routes(),
            tree_seeds=self._tree_seeds if self.settings.randomised else None,
            asked=self._asked,
            asked_trees=tree_ids,
            features=features,
            weights=self._tree_weights()[tree_ids],
        )

    def accept(self, splits: np.ndarray) -> None:
        child_ids = self.grove.split(self._asked, splits)
        child_nodes = self.grove.nodes[child_ids]
        self.grove.nodes["is_open"][child_ids] = (
            (child_nodes["depth"] < (self.settings.max_depth or math.inf))
            & (child_nodes["sums"][:, ROWS] >= 2 * self.settings.min_leaf_rows)
            & (child_nodes["sums"][:, :ROWS] > 0).all(axis=1)
        )

    def settle_values(self) -> np.ndarray:
        """Set each leaf and internal node's value to its weighted default rate, and return each node's total weight."""
        nodes = self.grove.nodes
        defaulters = (
            nodes["sums"][:, DEFAULTERS]
            * np.nan_to_num(self._tree_weights(), nan=1)[nodes["tree"]]
        )
        cover = np.maximum(nodes["sums"][:, PAYERS] + defaulters, np.finfo(float).tiny)
        nodes["value"] = defaulters / cover
        return cover

    def _tree_weights(self) -> np.ndarray:
        """Return the defaulter class weight per tree, or NaN if it depends on bootstrap class counts not yet known."""
        weight = self.settings.defaulter_weight
        if weight == BALANCED_PER_TREE:
            roots = self.grove.nodes[self.grove.roots]
            return np.where(
                roots["is_open"], np.nan, _balancing_weight(roots["sums"].T)
            )
        if weight == BALANCED:
            weight = _balancing_weight(
                np.array([self.sample.n_payers, self.sample.n_defaulters])
            )
        return np.full(len(self.grove.roots), float(weight))


def _balancing_weight(sums: np.ndarray) -> np.ndarray:
    return sums[PAYERS].clip(1) / sums[DEFAULTERS].clip(1)


def _impurity(sums: np.ndarray, defaulter_weight: np.ndarray) -> np.ndarray:
    """Return the Gini impurity scaled by the total row weight, or 0 if there are no rows."""
    defaulters = sums[DEFAULTERS] * defaulter_weight
    return (
        2 * sums[PAYERS] * defaulters / np.maximum(sums[PAYERS] + defaulters, _MIN_GAIN)
    )

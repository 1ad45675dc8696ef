"""Append-only node storage for trees during training, with split thresholds stored as bin indices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loanscope.models.trees import LEAF, Trees

N_SUMS = 3

# The best split for a node; feature is LEAF if there is none. Each learner defines what the sums represent.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i1"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("sums", "f8", N_SUMS),
        ("yes_sums", "f8", N_SUMS),
    ]
)

_NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i4"),
        ("key", "u8"),
        ("is_open", "?"),
        ("feature", "i1"),
        ("cut", "u1"),
        ("yes", "i4"),
        ("no", "i4"),
        ("gain", "f8"),
        ("value", "f8"),
        ("sums", "f8", N_SUMS),
    ]
)


class NodeTable:
    """Stores the nodes of a group of trees. ``is_open`` marks leaves that can still be split.

    A node's ``key`` is a pseudorandom number determined only by its tree's key and its path from the root.
    """

    def __init__(self, tree_keys: np.ndarray):
        self._buffer = np.zeros(1024, _NODE_DTYPE)
        self._size = 0
        self.roots = self._append(np.arange(len(tree_keys)), 0, tree_keys)

    @property
    def nodes(self) -> np.ndarray:
        return self._buffer[: self._size]

    def split(self, node_ids: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Close the given nodes, append open children for those with a split, and return the child node ids."""
        for field in ("feature", "cut", "gain", "sums"):
            self.nodes[field][node_ids] = splits[field]
        self.nodes["is_open"][node_ids] = False

        has_split = splits["feature"] != LEAF
        parents = node_ids[has_split]
        splits = splits[has_split]
        tree_ids = self.nodes["tree"][parents]
        depths = self.nodes["depth"][parents] + 1
        yes, no = (
            self._append(tree_ids, depths, keys)
            for keys in derive_keys(self.nodes["key"][parents], 2).T
        )
        nodes = self.nodes
        nodes["yes"][parents], nodes["no"][parents] = yes, no
        nodes["sums"][yes], nodes["sums"][no] = (
            splits["yes_sums"],
            splits["sums"] - splits["yes_sums"],
        )
        return np.concatenate([yes, no])

    def routes(self) -> Trees:
        """Return a snapshot of the current trees for routing binned rows."""
        return Trees(
            self.roots,
            *(self.nodes[field].copy() for field in ("feature", "cut", "yes", "no")),
        )

    def _append(
        self, tree_ids: np.ndarray, depth: np.ndarray | int, keys: np.ndarray
    ) -> np.ndarray:
        start, self._size = self._size, self._size + len(tree_ids)
        if self._size > len(self._buffer):
            self._buffer = np.concatenate(
                [self._buffer, np.zeros(self._size, _NODE_DTYPE)]
            )
        new_nodes = self._buffer[start : self._size]
        new_nodes["tree"], new_nodes["depth"], new_nodes["key"] = tree_ids, depth, keys
        new_nodes["is_open"], new_nodes["feature"] = True, LEAF
        return np.arange(start, self._size, dtype=np.int32)


def derive_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """Derive ``n`` pseudorandom keys from each input key using SplitMix64."""
    mixed = keys[:, None] + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def cut_values(
    feature: np.ndarray, bins: np.ndarray, cuts: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each node's split threshold (the lower edge of its bin), or 0 for leaves."""
    thresholds = np.zeros(len(feature))
    for feature_idx, feature_cuts in enumerate(cuts):
        thresholds[feature == feature_idx] = feature_cuts[
            bins[feature == feature_idx] - 1
        ]
    return thresholds


def build_ensemble(
    node_tables: Sequence[NodeTable],
    cuts: Sequence[np.ndarray],
    covers: Sequence[np.ndarray],
) -> Trees:
    """Merge ``node_tables`` and their per-node ``covers`` into one ensemble that splits on feature values."""
    sizes = [len(table.nodes) for table in node_tables]
    offsets = (np.cumsum(sizes) - sizes).astype(np.int32)

    def concat_field(field: str) -> np.ndarray:
        return np.concatenate([table.nodes[field] for table in node_tables])

    return Trees(
        roots=np.concatenate(
            [
                table.roots + offset
                for table, offset in zip(node_tables, offsets, strict=True)
            ]
        ),
        feature=concat_field("feature"),
        cut=cut_values(concat_field("feature"), concat_field("cut"), cuts),
        yes=concat_field("yes") + offsets.repeat(sizes),
        no=concat_field("no") + offsets.repeat(sizes),
        value=concat_field("value"),
        cover=np.concatenate(covers),
        gain=concat_field("gain"),
    )

"""Brute-force reference implementations for testing Spark jobs whose logic cannot be expressed in SQL."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd

from loanscope.schema import CLIENT, FEATURES, LABEL
from tests.comparing import run_statement


def imputed_train(data_dir: str) -> pd.DataFrame:
    """Return the preprocessed training rows sorted by client id, with remaining nulls imputed with medians."""
    prepared_pdf = run_statement("prepare_training_data", data_dir).to_pandas()
    train_pdf = prepared_pdf[prepared_pdf.conjunto == "train"].sort_values(CLIENT)[
        [CLIENT, LABEL, *FEATURES]
    ]
    return train_pdf.fillna(train_pdf.median()).reset_index(drop=True)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate indices and squared distances for each query, nearest first, with ties in input order."""
    squared_distances = sum(
        (queries[:, None, j] - candidates[None, :, j]) ** 2
        for j in range(candidates.shape[1])
    )
    order = np.argsort(squared_distances, axis=1, kind="stable")
    return order, np.take_along_axis(squared_distances, order, axis=1)


def shapley(nodes: list[dict], values: dict) -> dict[str, float]:
    """Compute exact Shapley values for one tree as a weighted sum over all subsets of the features it uses."""

    def expected_value(coalition: frozenset, node_id: int = 0) -> float:
        node = nodes[node_id]
        if node["feature"] is None:
            return node["leaf_value"]
        children = node["yes_node"], node["no_node"]
        if node["feature"] in coalition:
            value = values[node["feature"]]
            return expected_value(
                coalition,
                (
                    children[0]
                    if value is not None and value < node["cut"]
                    else children[1]
                ),
            )
        return (
            sum(
                expected_value(coalition, child) * nodes[child]["cover"]
                for child in children
            )
            / node["cover"]
        )

    features = {node["feature"] for node in nodes} - {None}
    subsets = [
        frozenset(combo)
        for size in range(len(features) + 1)
        for combo in combinations(features, size)
    ]
    payoffs = {subset: expected_value(subset) for subset in subsets}
    return {
        feature: sum(
            (payoffs[subset | {feature}] - payoffs[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }


def ensemble_shapley(trees: list[list[dict]], values: dict) -> list[float]:
    tree_contributions = [shapley(nodes, values) for nodes in trees]
    return [
        sum(contributions.get(feature, 0.0) for contributions in tree_contributions)
        for feature in FEATURES
    ]


def gini_tree(
    x: np.ndarray, y: np.ndarray, max_depth: int, min_rows: int, node_id: int = 1
) -> dict[int, tuple]:
    """Fit a Gini tree by trying every midpoint. Return each node's feature, threshold, row count and defaulter count."""

    def impurity(labels: np.ndarray) -> float:
        return 2 * labels.mean() * (1 - labels.mean()) * len(labels) / len(y)

    candidates = []
    for feature in range(x.shape[1] if node_id.bit_length() <= max_depth else 0):
        unique_values = np.unique(x[:, feature])
        for cut in (unique_values[:-1] + unique_values[1:]) / 2:
            left = x[:, feature] <= cut
            if min_rows <= left.sum() <= len(y) - min_rows:
                candidates.append(
                    (impurity(y) - impurity(y[left]) - impurity(y[~left]), feature, cut)
                )
    best_gain = max((gain for gain, _, _ in candidates), default=0)
    if best_gain <= 1e-12:
        return {node_id: (None, None, len(y), y.sum())}
    _, feature, cut = next(
        split for split in candidates if split[0] >= best_gain - 1e-12
    )
    left = x[:, feature] <= cut
    return {
        node_id: (FEATURES[feature], cut, len(y), y.sum()),
        **gini_tree(x[left], y[left], max_depth, min_rows, 2 * node_id),
        **gini_tree(x[~left], y[~left], max_depth, min_rows, 2 * node_id + 1),
    }


def boosted_margins(
    x: np.ndarray, y: np.ndarray, settings, defaulter_weight: float
) -> np.ndarray:
    """Return the margins from sequential second-order boosting with leaf-wise growth and no subsampling."""
    weights = np.where(y, defaulter_weight, 1.0)
    margins = np.full(len(y), math.log(weights[y == 1].sum() / weights[y == 0].sum()))
    for _ in range(settings.n_trees):
        proba = 1 / (1 + np.exp(-margins))
        margins += _newton_tree(
            x, weights * (proba - y), weights * proba * (1 - proba), settings
        )
    return margins


def _newton_tree(
    x: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, settings
) -> np.ndarray:
    def leaf_value(mask: np.ndarray) -> float:
        gradient_sum = gradients[mask].sum()
        return (
            -np.sign(gradient_sum)
            * max(abs(gradient_sum) - settings.l1, 0)
            / (hessians[mask].sum() + settings.l2)
        )

    def leaf_gain(mask: np.ndarray) -> float:
        return leaf_value(mask) ** 2 * (hessians[mask].sum() + settings.l2) / 2

    def is_valid_leaf(mask: np.ndarray) -> bool:
        return (
            mask.sum() >= settings.min_leaf_rows
            and hessians[mask].sum() >= settings.min_leaf_mass
        )

    def find_best_split(mask: np.ndarray, depth: int) -> tuple:
        left_masks = (
            mask & (column < cut)
            for column in x.T
            for cut in np.unique(column[mask])[1:]
        )
        allowed = (
            left
            for left in left_masks
            if depth < settings.max_depth
            and is_valid_leaf(left)
            and is_valid_leaf(mask & ~left)
        )
        splits = (
            (leaf_gain(left) + leaf_gain(mask & ~left) - leaf_gain(mask), left)
            for left in allowed
        )
        return *max(splits, key=lambda split: split[0], default=(0, None)), mask, depth

    leaves = [find_best_split(np.ones(len(x), bool), 0)]
    while len(leaves) < (settings.max_leaves or math.inf) and leaves[-1][0] > 1e-6:
        _, left, mask, depth = leaves.pop()
        leaves = sorted(
            [
                *leaves,
                find_best_split(left, depth + 1),
                find_best_split(mask & ~left, depth + 1),
            ],
            key=lambda leaf: leaf[0],
        )
    return settings.learning_rate * sum(
        mask * leaf_value(mask) for _, _, mask, _ in leaves
    )

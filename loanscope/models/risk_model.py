"""A fitted model with everything needed to turn raw inputs into decisions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanscope.functions.decisions import DEFAULT_THRESHOLD
from loanscope.functions.features import FeaturePreprocessor
from loanscope.models.trees import LEAF, Trees

LOGIT = "logit"
MEAN = "mean"

# Trees are broadcast to every executor, at about 35 bytes per node. Larger forests are fitted, saved and scored in parts.
MAX_BROADCAST_NODES = 20_000_000
MAX_SENT_NODES = 2 * MAX_BROADCAST_NODES


@dataclass(frozen=True)
class RiskModel:
    """A tree ensemble with its preprocessor, decision threshold and optional training ``settings``.

    With the 'logit' link, a row's *margin* is its log-odds: ``base_margin`` plus the sum of its leaf values.
    With the 'mean' link, it is the mean of those values, which is already a probability.
    """

    name: str
    preparation: FeaturePreprocessor
    trees: Trees
    link: str
    base_margin: float = 0.0
    threshold: float = DEFAULT_THRESHOLD
    settings: str | None = None

    def __post_init__(self):
        if self.link not in (LOGIT, MEAN):
            raise ValueError(f"model {self.name} has the unknown link {self.link!r}")

    @property
    def feature_names(self) -> list[str]:
        return list(self.preparation.feature_sql())

    def margin(self, leaf_sums: np.ndarray | float) -> np.ndarray | float:
        return (
            self.base_margin + leaf_sums
            if self.link == LOGIT
            else leaf_sums / len(self.trees)
        )

    def expected_margin(self) -> float:
        """Return the baseline margin when no features are known, using each tree's cover-weighted mean leaf value."""
        trees, total = self.trees, 0.0
        for nodes, tree_ids in trees.levels():
            is_leaf = trees.feature[nodes] == LEAF
            leaves = nodes[is_leaf]
            total += np.sum(
                trees.value[leaves]
                * trees.cover[leaves]
                / trees.cover[trees.roots[tree_ids[is_leaf]]]
            )
        return float(self.margin(total))

    def importances(self) -> dict[str, float]:
        """Return each feature's mean gain per split, normalised to sum to 1, or all zeros if there are no splits."""
        if self.trees.gain is None:
            raise ValueError(f"model {self.name} was stored without split gains")
        nodes = np.concatenate([nodes for nodes, _ in self.trees.levels()])
        splits = nodes[self.trees.feature[nodes] != LEAF]
        names = self.feature_names
        feature_ids = self.trees.feature[splits]
        mean_gain = np.bincount(
            feature_ids, self.trees.gain[splits], len(names)
        ) / np.bincount(feature_ids, None, len(names)).clip(1)
        return dict(
            zip(names, (mean_gain / (mean_gain.sum() or 1)).tolist(), strict=True)
        )


def check_broadcast_size(n_nodes: int) -> None:
    """Raise ``ValueError`` if there are too many tree nodes to broadcast to the executors."""
    if n_nodes > MAX_SENT_NODES:
        raise ValueError(
            f"{n_nodes:,} tree nodes are too many to send at once; use load_in_parts and score_in_parts"
        )

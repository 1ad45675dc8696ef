"""Model families, their default hyperparameters, and their tuning grids."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

from loanscope.models.risk_model import MEAN, RiskModel
from loanscope.models.trees import Trees
from loanscope.training.bagging import BALANCED, BALANCED_PER_TREE, Forest
from loanscope.training.boosting import Boosting
from loanscope.training.samples import ProfiledSample


@dataclass(frozen=True)
class Prior:
    """Baseline model that predicts the training default rate for every applicant."""

    def learners(self, sample: ProfiledSample) -> list:
        return []

    def model(self, name: str, sample: ProfiledSample, learners: list) -> RiskModel:
        return RiskModel(
            name,
            sample.preparation,
            Trees.constant(sample.n_defaulters / sample.n_rows),
            MEAN,
        )


Settings = Prior | Forest | Boosting

PRIOR = Prior()
TREE = Forest(n_trees=1, max_depth=7, min_leaf_rows=50, randomised=False)
FOREST = Forest(n_trees=300, max_depth=12, min_leaf_rows=30, defaulter_weight=14)
BOOSTED = Boosting(
    n_trees=500, max_depth=4, learning_rate=0.03, min_leaf_mass=80, row_share=0.9
)
LEAFWISE = Boosting(
    n_trees=500, max_depth=5, learning_rate=0.03, min_leaf_rows=150, max_leaves=31
)


def default_settings(
    n_forest_trees: int = FOREST.n_trees, n_boosted_trees: int = BOOSTED.n_trees
) -> dict[str, Settings]:
    """Return the hyperparameters used to compare the model families before tuning."""
    return {
        "prior": PRIOR,
        "tree": replace(TREE, max_depth=8),
        "forest": replace(FOREST, n_trees=n_forest_trees, defaulter_weight=BALANCED),
        "boosted": replace(
            BOOSTED,
            n_trees=n_boosted_trees,
            max_depth=5,
            learning_rate=0.05,
            min_leaf_mass=100,
        ),
        "leafwise": replace(
            LEAFWISE,
            n_trees=n_boosted_trees,
            max_depth=6,
            learning_rate=0.05,
            min_leaf_rows=120,
        ),
    }


@dataclass(frozen=True, eq=False)
class Candidate:
    """One point in a family's tuning grid. ``choices`` holds the hyperparameter values that identify it in reports."""

    family: str
    settings: Settings
    choices: dict[str, int | str]

    @property
    def description(self) -> str:
        return (
            ", ".join(f"{name}={value}" for name, value in self.choices.items())
            or "train default rate"
        )

    @property
    def name(self) -> str:
        return f"{self.family} ({self.description})"


def tree_grid() -> list[Candidate]:
    return [
        Candidate("tree", replace(TREE, max_depth=depth), {"max_depth": depth})
        for depth in range(1, 16)
    ]


def forest_grid(n_trees: int = FOREST.n_trees) -> list[Candidate]:
    class_weights = {
        "balanced": BALANCED,
        "balanced_subs": BALANCED_PER_TREE,
        "balanced_1_14": 14,
    }
    return [
        Candidate(
            "forest",
            replace(
                FOREST,
                n_trees=n_trees,
                max_depth=depth,
                defaulter_weight=class_weights[weighting],
            ),
            {
                "max_depth": str(depth or "none"),
                "class_weight": weighting,
                "n_trees": n_trees,
            },
        )
        for depth, weighting in product((6, 8, 10, 12, 15, None), class_weights)
    ]


def boosting_grids(n_trees: int = BOOSTED.n_trees) -> list[Candidate]:
    def build_candidate(
        family: str,
        defaults: Boosting,
        depth: int,
        rate_pct: int,
        min_leaf: int,
        **limits,
    ) -> Candidate:
        settings = replace(
            defaults,
            n_trees=n_trees,
            max_depth=depth,
            learning_rate=rate_pct / 100,
            **limits,
        )
        choices = {
            "max_depth": depth,
            "rate_pct": rate_pct,
            "min_leaf": min_leaf,
            "n_trees": n_trees,
        }
        return Candidate(family, settings, choices)

    boosted_grid = [
        build_candidate(
            "boosted", BOOSTED, depth, rate_pct, min_hessian, min_leaf_mass=min_hessian
        )
        for depth, rate_pct, min_hessian in product((4, 5, 6), (3, 5, 7), (80, 100))
    ]
    leafwise_grid = [
        build_candidate(
            "leafwise",
            LEAFWISE,
            depth,
            rate_pct,
            min_rows,
            min_leaf_rows=min_rows,
            max_leaves=2**depth - 1,
        )
        for depth, rate_pct, min_rows in product((5, 6, 7), (3, 5, 7), (100, 150))
    ]
    return boosted_grid + leafwise_grid

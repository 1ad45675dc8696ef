"""Predictive probabilities and table-count sampling for the Pitman-Yor Chinese restaurant process."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from loanscope.llm.batches import parent_indices, expand_ranges, run_offsets

MAX_SECTION = 256


@dataclass(frozen=True)
class PitmanYorPrior:
    """Prior shared by all restaurants. ``total_customers`` and ``total_tables`` are sums over a restaurant's dishes."""

    discount: float = 0.85
    strength: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_probs
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its counts of ``customers`` and ``tables``."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_probs
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_opening(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's table weight, an auxiliary variable that makes its dishes conditionally independent.

        The product of strength + i * discount over a restaurant's tables is a moment of this gamma variable.
        """
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, resampling all of its customers as one block.

        The total probability of all seatings of c customers at t tables is proportional to the generalised Stirling
        number S(c, t) times the table weight to the power t. A dish with more than ``MAX_SECTION`` customers is split
        into equal sections that share the weight proportionally, which approximates the same distribution.
        """
        tables = np.minimum(customers, 1)
        to_resample = np.flatnonzero(customers > 1)
        n_sections = -(-customers[to_resample] // MAX_SECTION)
        section_parents = parent_indices(n_sections)
        dish = to_resample[section_parents]
        sizes = (
            customers[dish] + expand_ranges(np.zeros_like(to_resample), n_sections)
        ) // n_sections[section_parents]
        log_weights = np.log(
            np.maximum(weights[dish] * sizes / customers[dish], np.finfo(float).tiny)
        )

        section_tables = np.empty(len(sizes))
        size_order = np.argsort(sizes.astype(np.uint16), kind="stable")
        for start, stop in pairwise(run_offsets(sizes[size_order]).tolist()):
            group = size_order[start:stop]
            size = sizes[group[0]]
            logits = _log_stirling(self.discount)[size, 1 : size + 1, None] + np.outer(
                np.arange(size), log_weights[group]
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            section_tables[group] = 1 + (
                cumulative < rng.random(len(group)) * cumulative[-1]
            ).sum(axis=0)
        tables[to_resample] = np.bincount(section_parents, section_tables)
        return tables


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    table = np.full((MAX_SECTION + 1, MAX_SECTION + 1), -np.inf)
    table[0, 0] = 0.0
    for n in range(MAX_SECTION):
        existing_table_term = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1 : n + 2] = np.logaddexp(
            table[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return table

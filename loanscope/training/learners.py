"""What a kind of tree learner must provide for its trees to be grown in shared passes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from loanscope.training.blocks import Block
from loanscope.training.samples import ProfiledSample


class BinnedTree(NamedTuple):
    """A small tree over bins, cheap to send. It starts as leaf 0.

    Split i moves the rows of ``leaves[i]`` whose bin of ``features[i]`` is ``cuts[i]`` or more to the new leaf i + 1.
    """

    leaves: list[int]
    features: list[int]
    cuts: list[int]
    values: list[float]

    @classmethod
    def root(cls) -> BinnedTree:
        return cls([], [], [], [])

    def split(self, leaf: int, feature: int, cut: int) -> int:
        """Add a split and return the new leaf."""
        self.leaves.append(leaf)
        self.features.append(feature)
        self.cuts.append(cut)
        return len(self.cuts)

    def place_among(self, leaves: list[int] | slice, bins: np.ndarray) -> np.ndarray:
        """For each row the place of its leaf among ``leaves``, from 1, or else 0."""
        n_rows = bins.shape[1]
        members = [np.packbits(np.ones(n_rows, bool))]
        for leaf, feature, cut in zip(
            self.leaves, self.features, self.cuts, strict=True
        ):
            members.append(np.packbits(bins[feature] >= cut) & members[leaf])
            members[leaf] ^= members[-1]
        chosen = np.array(members)[leaves]
        places = np.zeros(n_rows, np.min_scalar_type(len(members)))
        # The rows of a leaf are a set of bits, so their places are put together one binary digit at a time.
        for digit in reversed(range(len(chosen).bit_length())):
            has_digit = np.arange(1, len(chosen) + 1) & (1 << digit) > 0
            places += places
            places += np.unpackbits(
                np.bitwise_or.reduce(chosen[has_digit]), count=n_rows
            )
        return places


def add_leaf_values(
    trees: Sequence[BinnedTree], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """``margins`` plus the leaf values of each row, added tree by tree so that storing them never changes a sum."""
    for tree in trees:
        leaves = tree.place_among(slice(1, None), bins).astype(np.intp)
        margins = margins + np.array(tree.values).take(leaves, mode="wrap")
    return margins


class HistogramQuery(ABC):
    """What a learner needs to know about its open nodes. It is sent to the tasks."""

    @property
    @abstractmethod
    def shape(self) -> tuple[int, ...]:
        """The shape of its histograms."""

    @property
    def n_bytes(self) -> int:
        return 8 * math.prod(self.shape)

    def new_tally(self) -> np.ndarray:
        """What a task counts all its blocks into."""
        return np.zeros(self.shape)

    @abstractmethod
    def count(self, block: Block, margins: np.ndarray, tally: np.ndarray) -> None:
        """Add the block's rows to ``tally``."""

    def histograms(self, tally: np.ndarray) -> np.ndarray:
        """The histograms of the counted rows. As doubles, they can be added across tasks."""
        return tally

    def of_open_nodes(self, counted: Sequence[np.ndarray]) -> np.ndarray:
        """The histograms to choose from, given those ``counted`` for the questions that it follows up, and for it."""
        return counted[-1]

    @abstractmethod
    def choose(self, histograms: np.ndarray) -> np.ndarray:
        """The best ``SPLIT`` of each node, given the histograms of all rows."""


class Learner(ABC):
    """Grows trees on one sample from the answers to its questions. It never sees a row."""

    def __init__(self, sample: ProfiledSample):
        self.sample = sample

    @abstractmethod
    def ask(self) -> HistogramQuery | None:
        """The next question, or none when all trees are grown."""

    def follow_up(self) -> HistogramQuery | None:
        """The next question in a form that builds on all histograms since the last ``ask``, if it has such a form."""
        return None

    @abstractmethod
    def accept(self, splits: np.ndarray) -> None:
        """Take the answer to the last question."""

    @property
    def n_unstored_splits(self) -> int:
        """The splits of the trees that ``take_unstored`` would give."""
        return 0

    def take_unstored(self) -> list[BinnedTree]:
        """The finished trees that further growth builds on and the blocks' margins lack; they then count as stored."""
        return []

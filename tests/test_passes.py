"""Test that training passes bound data transfer and memory usage regardless of table size."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from loanscope.functions.features import FeaturePreprocessor
from loanscope.operators.quantiles import value_cells
from loanscope.session import checkpoint
from loanscope.training.blocks import Block
from loanscope.training.families import BOOSTED, LEAFWISE
from loanscope.training.histograms import BinIndex
from loanscope.training.learners import BinnedTree
from loanscope.training.samples import ProfiledSample, Sample, profile_samples
from tests.tables import make_applicant, create_input_df


@pytest.fixture(scope="module")
def sample():
    return ProfiledSample("true", None, [np.arange(255.0)] * 15, 10_000, 10_000)


@pytest.fixture(scope="module")
def block(sample):
    """Return a block of synthetic rows with noisy labels that produce wide trees."""
    rng = np.random.default_rng(0)
    keys = rng.integers(2**32, size=20_000, dtype=np.uint32)
    bins = rng.integers(256, size=(15, 20_000), dtype=np.uint8)
    labels = (bins.sum(axis=0) + rng.normal(0, 200, 20_000) > 1912).astype(np.uint8)
    return Block(0, 0, 0, keys, labels, bins, BinIndex(bins, sample.bin_counts))


@pytest.fixture(scope="module")
def varied_rows(spark):
    """Return synthetic applicants with enough distinct values to fill many bins."""
    random_values = np.random.default_rng(1).random((3000, 4)).tolist()
    rows = [
        make_applicant(
            i,
            int(noise < utilization * debt),
            uso_limite_rotativo=utilization,
            razao_divida=debt,
            renda_mensal=9000 * income,
        )
        for i, (utilization, debt, income, noise) in enumerate(random_values)
    ]
    return checkpoint(create_input_df(spark, "applicants", rows))


def measure_peak_bytes(action):
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_serializes_bins_once_and_computes_exact_sums(block):
    assert len(pickle.dumps(block)) < 21 * len(block)
    slots = block.labels + np.uint8(1)
    weights = block.keys % 1000 - 500.0 + 1j
    expected = np.zeros((3, 15, 256), complex)
    np.add.at(
        expected, (slots, np.arange(15)[:, None], block.bins), np.tile(weights, (15, 1))
    )
    assert (
        block.index.sums(weights, slice(None), slots, 3) == expected.reshape(3, -1)
    ).all()


def test_rows_are_assigned_to_leaves_with_bounded_memory(block):
    tree = BinnedTree.root()
    expected = np.zeros(len(block), int)
    for split_index in range(300):
        leaf, feature = split_index // 2, split_index % 15
        expected[(expected == leaf) & (block.bins[feature] >= 100)] = tree.split(
            leaf, feature, 100
        )
    assert (tree.place_among(slice(1, None), block.bins) == expected).all()
    assert measure_peak_bytes(
        lambda: tree.place_among(slice(1, None), block.bins)
    ) < 150 * len(block)


def test_features_shared_across_samples_are_profiled_once(varied_rows, monkeypatch):
    capped = Sample(
        prepare=lambda median_income: FeaturePreprocessor(
            median_income, income_cap=5000
        )
    )
    samples = [Sample(), Sample("cliente_id % 3 = 0"), capped]
    counts = []
    expected = [
        profile_samples(varied_rows, [sample_spec])[0] for sample_spec in samples
    ]
    monkeypatch.setattr(
        "loanscope.training.samples.value_cells",
        lambda values: counts.append(values.count()) or value_cells(values),
    )
    for actual_profile, expected_profile in zip(
        profile_samples(varied_rows, samples), expected, strict=True
    ):
        assert actual_profile.preparation == expected_profile.preparation
        assert list(map(list, actual_profile.cuts)) == list(
            map(list, expected_profile.cuts)
        )
    assert counts == [(15 + 3) * 3000 + 15 * 1000]


@pytest.mark.parametrize("usual", [BOOSTED, LEAFWISE])
def test_histogram_subtraction_matches_full_computation(sample, block, usual):
    def compute_histograms(query):
        query.count(block, np.zeros(len(block)), histograms := query.new_tally())
        return histograms

    (learner,) = usual.learners(sample)
    for _ in range(3):
        query, level_histograms = learner.ask(), []
        while query:
            n_rows = np.count_nonzero(
                query.growing.place_among(query.asked, block.bins)
            )
            assert not level_histograms or n_rows < 0.51 * len(block)
            level_histograms.append(compute_histograms(query))
            assert (
                query.of_open_nodes(level_histograms)
                == compute_histograms(learner.ask())
            ).all()
            learner.accept(query.choose(query.of_open_nodes(level_histograms)))
            query = learner.follow_up()
        assert len(level_histograms) == usual.max_depth

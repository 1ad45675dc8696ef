import numpy as np
import pytest
from loanscope.plans import resampling
from loanscope.schema import CLIENT, FEATURES, LABEL
from loanscope.sources.tables import small_table
from tests import brute_force


def create_features_df(spark, matrix):
    rows = [(i, i % 2, row.tolist()) for i, row in enumerate(matrix)]
    return small_table(
        spark, rows, f"{CLIENT} bigint, {LABEL} int, features array<double>"
    ).repartition(3)


def make_lattice_points(n_rows, seed):
    """Generate points with many tied distances and one extreme outlier; a third are duplicates."""
    matrix = np.zeros((n_rows, len(FEATURES)))
    matrix[:, :4] = np.random.default_rng(seed).integers(-3, 4, (n_rows, 4))
    matrix[::3] = 0
    matrix[-1] = 1e7
    return matrix


def test_edited_neighbours_match_brute_force(spark, awkward_dir):
    train = brute_force.imputed_train(awkward_dir)
    x = train[list(FEATURES)].to_numpy(float)
    labels = train[LABEL].to_numpy()
    neighbour_indices, _ = brute_force.nearest_neighbours(x, x)
    keep_mask = [
        bool(labels[i] or not labels[row[row != i][:5]].any())
        for i, row in enumerate(neighbour_indices)
    ]
    actual = (
        resampling.edited_neighbours_undersample(spark, awkward_dir)
        .orderBy(CLIENT)
        .collect()
    )
    assert [tuple(row) for row in actual] == list(
        zip(train[CLIENT], labels, keep_mask, strict=True)
    )


def test_near_miss_matches_brute_force(spark, awkward_dir):
    train = brute_force.imputed_train(awkward_dir)
    non_defaulters, defaulters = (train[train[LABEL] == label] for label in (0, 1))
    x_majority, x_minority = (
        pdf[list(FEATURES)].to_numpy(float) for pdf in (non_defaulters, defaulters)
    )
    candidates = np.unique(
        brute_force.nearest_neighbours(x_minority, x_majority)[0][:, :3]
    )
    mean_distances = np.sqrt(
        brute_force.nearest_neighbours(x_majority[candidates], x_minority)[1][:, :3]
    ).mean(axis=1)
    selected = np.argsort(-mean_distances, kind="stable")[: len(x_minority)]
    expected = dict(
        zip(
            non_defaulters[CLIENT].to_numpy()[candidates[selected]],
            mean_distances[selected],
            strict=True,
        )
    )
    actual = (
        resampling.near_miss_undersample(spark, awkward_dir)
        .select(CLIENT, "mean_distance")
        .collect()
    )
    assert len(actual) == len(expected) + len(x_minority)
    assert dict(actual) == pytest.approx(expected | dict.fromkeys(defaulters[CLIENT]))


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_edited_neighbours_closely_match_exact_result(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact, approximate = (
        {row[CLIENT] for row in job(spark, data_dir).filter("NOT is_kept").collect()}
        for job in (
            resampling.edited_neighbours_undersample,
            resampling.approx_edited_neighbours,
        )
    )
    assert len(exact & approximate) >= 0.95 * max(len(exact), len(approximate))

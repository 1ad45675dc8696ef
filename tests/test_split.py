import hashlib
from collections import Counter

import pytest

from loanscope.operators import split
from loanscope.operators.split import find_split, positive_weight
from loanscope.schema import CLIENT, LABEL
from tests.comparing import assert_same_rows


def create_labelled_df(spark, n_rows, positive_interval=9):
    return spark.range(n_rows).selectExpr(
        f"id - 3 AS {CLIENT}", f"int(id % {positive_interval} = 1) AS {LABEL}"
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 7, 203])
def test_split_proportions_are_exact_per_label(spark, n_rows):
    df = create_labelled_df(spark, n_rows)
    assignments = find_split(df).assign_with_folds(df).collect()
    assert len(assignments) == n_rows
    for label in (0, 1):
        fold_counts = Counter(row.fold for row in assignments if row[LABEL] == label)
        assert fold_counts[None] == int(fold_counts.total() / 4 + 0.5)
        assert (
            max(fold_counts[fold] for fold in range(5))
            - min(fold_counts[fold] for fold in range(5))
            <= 1
        )


@pytest.mark.parametrize("digits", [1, split.DIGITS_PER_PASS])
def test_holdout_threshold_is_exact_regardless_of_pass_count(
    spark, monkeypatch, digits
):
    monkeypatch.setattr(split, "DIGITS_PER_PASS", digits)
    n_rows = 1_200_000
    df = spark.range(n_rows).selectExpr(f"id AS {CLIENT}", f"0 AS {LABEL}")
    hashes = sorted(
        hashlib.md5(f"42:{client_id}".encode()).hexdigest()
        for client_id in range(n_rows)
    )
    assert find_split(df).strata[0].last_holdout_draw == hashes[n_rows // 4 - 1]


def test_split_assignment_is_independent_of_partitioning_and_row_order(spark):
    df = create_labelled_df(spark, 500)
    shuffled_df = df.repartition(7).sortWithinPartitions(CLIENT, ascending=False)
    assert_same_rows(
        find_split(shuffled_df).assign_with_folds(shuffled_df),
        find_split(df).assign_with_folds(df),
    )


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        find_split(spark.range(5).selectExpr(f"id AS {CLIENT}", f"int(id) AS {LABEL}"))


def test_positive_weight_rounds_half_up():
    assert positive_weight(1005, 1000) == 1.01
    assert positive_weight(104_980, 7_520) == 13.96
    assert positive_weight(5, 0) is None

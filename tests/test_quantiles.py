import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.operators import quantiles
from loanscope.operators.quantiles import (
    decile_cuts,
    medians,
    order_statistics,
    percentiles,
    unpivot_values,
)
from loanscope.sources.tables import small_table


def create_value_table(spark, numbers):
    return unpivot_values(
        small_table(spark, [(number,) for number in numbers], "x double"), ["x"]
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_order_statistics_match_sorted_values_for_finite_doubles(spark, numbers):
    assert order_statistics(create_value_table(spark, numbers), range)["x"] == sorted(
        numbers
    )


@pytest.mark.parametrize("cells_per_pass", [2000, quantiles.CELLS_PER_PASS])
def test_percentiles_are_exact_for_clustered_and_duplicate_values(
    spark, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", cells_per_pass)
    rng = np.random.default_rng(0)
    numbers = 1000 + np.concatenate(
        [rng.random(20_000) * 1e-9, np.zeros(15_000), rng.normal(0, 3, 10_000)]
    )
    probabilities = [0, 0.01, 0.25, 0.5, 0.6180339, 0.99, 1]
    actual = percentiles(create_value_table(spark, numbers), probabilities)["x"]
    assert actual == pytest.approx(np.quantile(numbers, probabilities), rel=1e-15)


def test_medians_ignore_nulls_and_omit_all_null_series(spark):
    df = small_table(
        spark, [(1.0, None), (None, None), (4.0, None)], "some double, none double"
    )
    assert medians(unpivot_values(df, ["some", "none"])) == {"some": 2.5}


def test_decile_cuts_treat_weights_as_row_counts(spark):
    df = small_table(
        spark,
        [("a", 1.0, 5), ("a", 2.0, 1), ("a", 9.0, 4)],
        "series string, value double, weight long",
    )
    assert decile_cuts(df) == {"a": [1, 1, 1, 1, 1, 2, 9, 9, 9]}

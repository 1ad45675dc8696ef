import math

import pytest

from loanscope.functions.decisions import confusion_metrics
from loanscope.operators.metrics import threshold_grid_index, score_metrics
from loanscope.plans.evaluation import approx_ranking_metrics
from loanscope.schema import LABEL
from loanscope.sources.tables import read_table, small_table


def test_ranking_metrics_match_hand_calculated_values(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.6), ("m", 1, 0.6), ("m", 0, 0.1), ("m", 1, None)]
    actual = score_metrics(
        small_table(spark, rows, f"modelo string, {LABEL} int, proba double"),
        ["modelo"],
    ).first()
    assert actual.auc == 3.5 / 4
    assert actual.average_precision == pytest.approx((1 + 2 / 3) / 2)
    assert actual.brier == pytest.approx((0.01 + 0.36 + 0.16 + 0.01) / 4)
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (2, 1, 0, 1)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_binned_metrics_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = read_table(spark, data_dir, "backtest_scores")
    exact = {
        row[:2]: row for row in score_metrics(scores, ["modelo", "conjunto"]).collect()
    }
    binned = {row[:2]: row for row in approx_ranking_metrics(spark, data_dir).collect()}
    assert binned.keys() == exact.keys()
    for key, expected in exact.items():
        assert binned[key].n_defaulters == expected.tp + expected.fn
        assert binned[key].auc == pytest.approx(expected.auc, abs=0.001)
        assert binned[key].average_precision == pytest.approx(
            expected.average_precision, abs=0.005
        )


@pytest.mark.parametrize("steps", [10, 100, 10_000])
def test_threshold_grid_index_is_exact_at_and_just_below_thresholds(spark, steps):
    at_threshold = [(k / steps, k) for k in range(steps + 1)]
    below_threshold = [
        (math.nextafter(k / steps, 0), k - 1) for k in range(1, steps + 1)
    ]
    scores = small_table(
        spark, at_threshold + below_threshold, "proba double, expected int"
    )
    assert scores.filter(threshold_grid_index(steps) != scores.expected).count() == 0


def test_business_metrics_for_known_loan_book(spark):
    counts = small_table(
        spark, [(1816, 5458, 690, 29_536)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    expected = {
        "cost": 6_179_000,
        "approved_pct": 80.60,
        "book_default_pct": 2.28,
        "savings_pct": 50.69,
        "payers_refused_pct": 15.60,
        "defaulters_refused_pct": 72.47,
    }
    assert counts.select(
        *confusion_metrics(*expected)
    ).first().asDict() == pytest.approx(expected, abs=0.005)

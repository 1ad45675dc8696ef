"""Check reports on small synthetic datasets against hand-calculated values."""

from datetime import UTC, datetime
from math import log

import pytest
from pyspark.sql.functions import lit

from loanscope.operators import monitoring
from loanscope.operators.preparation import fit_scalers, scale
from loanscope.schema import FEATURES, LABEL
from loanscope.sources.tables import small_table

END_OF_MAY = datetime(2023, 5, 31, 23, 59, 59, tzinfo=UTC)
START_OF_JUNE = datetime(2023, 6, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def decided(spark):
    rows = [
        (END_OF_MAY, "SP", 0.9, "RECUSAR", 1),
        (END_OF_MAY, " sp", 0.6, "RECUSAR", 0),
        (END_OF_MAY, "SP", 0.4, "APROVAR", 1),
        (END_OF_MAY, "SP", 0.4, "APROVAR", 0),
        (END_OF_MAY, "SP", 0.1, "APROVAR", 0),
        (END_OF_MAY, "RJ", 0.7, "RECUSAR", None),
        (START_OF_JUNE, "SP", 0.2, "APROVAR", None),
    ]
    schema = (
        f"submitted_at timestamp, uf string, proba double, decision string, {LABEL} int"
    )
    return small_table(spark, rows, schema).withColumns(
        {"idade": lit(40), "renda_mensal": lit(0.0)}
    )


def test_population_stability_index(spark):
    baseline = monitoring.fit_baseline(
        small_table(spark, [(0,)] * 5 + [(1,)] * 4 + [(None,)], "x int"), ["x"]
    )
    requests = [(END_OF_MAY, x) for x in (0, 1, 1, None)] + [(START_OF_JUNE, 0)]
    monthly_psi = monitoring.monthly_stability(
        small_table(spark, requests, "submitted_at timestamp, x int"), baseline
    )
    expected_may = (
        0.25 * log(0.5 / 0.25) + 0.1 * log(0.5 / 0.4) + 0.15 * log(0.25 / 0.1)
    )
    expected_june = (
        0.5 * log(1 / 0.5) + 0.3999 * log(0.4 / 0.0001) + 0.0999 * log(0.1 / 0.0001)
    )
    assert [row.psi for row in sorted(monthly_psi.collect())] == pytest.approx(
        [expected_may, expected_june]
    )


def test_monthly_performance(decided):
    may, june = sorted(monitoring.monthly_performance(decided).collect())
    assert (may.n_requests, may.n_labelled, may.fn, may.fp, may.cost) == (
        6,
        5,
        1,
        1,
        5500,
    )
    assert (may.auc, may.savings_pct) == pytest.approx((4.5 / 6, 45))
    assert may.brier == pytest.approx((0.01 + 0.36 + 0.36 + 0.16 + 0.01) / 5)
    assert (
        june.n_requests,
        june.n_labelled,
        june.auc,
        june.cost,
        june.savings_pct,
    ) == (1, 0, None, 0, None)


def test_monthly_fairness(decided):
    by_state = sorted(
        monitoring.monthly_fairness(decided).filter("dimension = 'uf'").collect()
    )
    assert [row[2:] for row in by_state] == [
        ("RJ", 1, 1, 100, 0, 0, None, None),
        ("SP", 5, 2, 40, 3, 2, 100 / 3, 50),
        ("SP", 1, 0, 0, 0, 0, None, None),
    ]


def test_standard_and_robust_scaling(spark):
    ages = small_table(
        spark, [(age,) for age in (20, 40, 40, 40, 50, 50, 70, 90)], "idade int"
    )
    train = ages.withColumns({name: lit(3) for name in FEATURES if name != "idade"})
    unseen = train.limit(1).withColumns({"idade": lit(80), "dependentes": lit(5)})
    scaled = {
        row.scaler: (row.idade, row.dependentes)
        for row in scale(unseen, fit_scalers(train)).collect()
    }
    assert scaled == {
        "standard": pytest.approx(((80 - 50) / 20, 2)),
        "robust": pytest.approx(((80 - 45) / 15, 2)),
    }

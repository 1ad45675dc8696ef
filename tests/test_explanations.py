from dataclasses import replace

import numpy as np
import pytest

from loanscope.functions import notices
from loanscope.plans import serving
from loanscope.schema import FEATURES, REQUEST
from loanscope.sources.outputs import OutputFolder
from tests import brute_force
from tests.comparing import run_statement
from tests.tables import HIGH_RISK_INPUTS, read_rows, make_request, write_tables


@pytest.fixture(scope="module")
def stored_trees(small_dir):
    return [
        tree["nodes"]
        for tree in read_rows(small_dir, "model_trees")
        if tree["modelo"] == "boosted"
    ]


def test_assessments_match_batch_decisions_and_top_five_shap_values(
    spark, awkward_dir, stored_trees, tmp_path
):
    reasons = (
        serving.assess_requests(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values([REQUEST, "ranking"])
    )
    decisions = (
        run_statement("score_requests", awkward_dir).to_pandas().sort_values(REQUEST)
    )
    valid = decisions[decisions.is_valid]
    assert reasons[REQUEST].tolist() == valid[REQUEST].repeat(5).tolist()
    assert reasons.decision.tolist() == valid.decision.repeat(5).tolist()
    assert reasons.proba.to_numpy() == pytest.approx(valid.proba.repeat(5).to_numpy())
    assert OutputFolder(spark, tmp_path).read_table("quarantine").count() == len(
        decisions
    ) - len(valid)

    prepared = {
        row[REQUEST]: row
        for row in run_statement("prepare_requests", awkward_dir).to_pylist()
    }
    for request_id in (1, 3, 8):
        expected = dict(
            zip(
                FEATURES,
                brute_force.ensemble_shapley(stored_trees, prepared[request_id]),
                strict=True,
            )
        )
        actual = reasons[reasons[REQUEST] == request_id]
        assert (
            actual.feature.tolist()
            == sorted(expected, key=lambda name: -abs(expected[name]))[:5]
        )
        assert actual.contribution.tolist() == pytest.approx(
            [expected[name] for name in actual.feature]
        )
        assert actual.feature_value.tolist() == [
            prepared[request_id][name] for name in actual.feature
        ]
        assert actual.direction.tolist() == [
            "up" if expected[name] > 0 else "down" for name in actual.feature
        ]


def test_notices_include_decision_and_audited_factor_descriptions(
    spark, small_dir, tmp_path
):
    requests = [
        make_request(1),
        make_request(1),
        make_request(2, **HIGH_RISK_INPUTS),
        make_request(3, idade=5),
    ]
    data_dir = write_tables(small_dir, tmp_path, credit_requests=requests)
    approval, refusal = (
        serving.customer_decision_notices(spark, data_dir).orderBy(REQUEST).collect()
    )
    audit_record = (
        serving.decision_audit_trail(spark, data_dir).where(f"{REQUEST} = 2").first()
    )
    assert audit_record.raw_inputs.asDict() == HIGH_RISK_INPUTS
    assert refusal.main_features == [
        reason.feature for reason in audit_record.reasons[:3]
    ]
    assert (
        "request 1 was approved" in approval.notice
        and "request 2 was not approved" in refusal.notice
    )
    for rank, feature in enumerate(refusal.main_features, start=1):
        assert (
            f"{rank}. Counted against you: {notices.FACTOR_DESCRIPTIONS[feature]}."
            in refusal.notice
        )
    assert tuple(notices.FACTOR_DESCRIPTIONS) == FEATURES

"""Tests for the audit trail, manual overrides and champion/challenger comparison. All verdicts are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from loanscope.models.bundle import export_bundle_without_metrics
from loanscope.models.scoring import decide_requests
from loanscope.models.store import (
    fingerprint,
    load_production_model,
    load_stored_models,
)
from loanscope.operators.reviews import merge_verdicts
from loanscope.plans.monitoring import challenger_swap_sets
from loanscope.plans.serving import decision_audit_trail
from loanscope.schema import LABEL, REQUEST
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table, small_table
from tests.comparing import run_statement
from tests.tables import BASE_TIMESTAMP, make_request, write_tables

YES, NO = "APROVAR", "RECUSAR"


def test_audit_trail_is_append_only(spark, small_dir, tmp_path):
    first_batch_dir = write_tables(
        small_dir,
        tmp_path / "early",
        credit_requests=[make_request(1), make_request(1), make_request(2, idade=3)],
    )
    second_batch_dir = write_tables(
        small_dir,
        tmp_path / "later",
        credit_requests=[make_request(1), make_request(3)],
    )
    (first_record,) = decision_audit_trail(spark, first_batch_dir, tmp_path).collect()
    (tmp_path / "audit_trail" / "run=2").mkdir()
    assert decision_audit_trail(spark, first_batch_dir, tmp_path).collect() == [
        first_record
    ]
    assert (
        tmp_path / "audit_trail" / "run=1" / f"decided_on={first_record.decided_on}"
    ).is_dir()

    strict_model = replace(load_production_model(spark, small_dir), threshold=0.0)
    export_bundle_without_metrics(
        OutputFolder(spark, tmp_path / "bundle"), strict_model
    )
    existing, appended = (
        decision_audit_trail(spark, second_batch_dir, tmp_path, tmp_path / "bundle")
        .orderBy(REQUEST)
        .collect()
    )
    assert existing == first_record and (
        existing.decision,
        appended.decision,
        appended.model_fingerprint,
    ) == (YES, NO, fingerprint(strict_model))


@pytest.mark.parametrize(
    "deliveries", [[slice(None)], [slice(1, None), slice(0, 1), slice(None)]]
)
def test_merge_applies_latest_verdict_regardless_of_arrival_order(
    spark, tmp_path, deliveries
):
    scores = [(1, 0.9, NO), (2, 0.5, YES), (3, 0.62, NO), (4, 0.1, YES), (5, 0.6, NO)]
    reviews = [
        (1, NO, 1),
        (1, YES, 2),
        (1, YES, 2),
        (5, YES, 1),
        (5, NO, 1),
        (9, YES, 1),
        (4, "maybe", 1),
        (None, NO, 1),
    ]
    verdicts = [
        (request_id, verdict, BASE_TIMESTAMP + timedelta(days=day))
        for request_id, verdict, day in reviews
    ]
    folder = OutputFolder(spark, tmp_path)
    for batch_slice in deliveries:
        decisions = small_table(
            spark, scores, f"{REQUEST} bigint, proba double, decision string"
        )
        verdict_batch = small_table(
            spark,
            verdicts[batch_slice],
            f"{REQUEST} bigint, verdict string, reviewed_at timestamp",
        )
        merged = sorted(merge_verdicts(folder, decisions, verdict_batch).collect())
        scores = [(request_id, 0.0, YES) for request_id, _, _ in scores]
    assert [row[:6] for row in merged] == [
        (1, 0.9, NO, False, "overridden", YES),
        (2, 0.5, YES, True, "pending", None),
        (3, 0.62, NO, True, "pending", None),
        (4, 0.1, YES, False, "automatic", YES),
        (5, 0.6, NO, True, "confirmed", NO),
    ]
    assert (
        KeyedTable(folder, "verdicts", [REQUEST, "verdict", "reviewed_at"])
        .read()
        .count()
        == 5
    )
    assert Counter(
        row[REQUEST] for row in folder.read_table("quarantine").collect()
    ) == Counter([9, 4, None])


def test_swap_sets_report_counts_and_cost_change_per_decision_pair(spark, awkward_dir):
    valid_ids = {
        row[REQUEST]
        for row in run_statement("score_requests", awkward_dir).to_pylist()
        if row["is_valid"]
    }
    outcomes = {
        row[REQUEST]: row[LABEL]
        for row in run_statement("labelled_requests_merge", awkward_dir).to_pylist()
    }
    requests = read_table(spark, awkward_dir, "credit_requests")
    decisions = {
        name: dict(
            decide_requests(requests, model).select(REQUEST, "decision").collect()
        )
        for name, model in load_stored_models(spark, awkward_dir).items()
    }

    def compute_cost(model_name, request_ids):
        return sum(
            {(YES, 1): 5000, (NO, 0): 500}.get(
                (decisions[model_name][request_id], outcomes.get(request_id)), 0
            )
            for request_id in request_ids
        )

    rows = challenger_swap_sets(spark, awkward_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 16
    for row in rows:
        swap_set_ids = [
            request_id
            for request_id in valid_ids
            if (decisions["boosted"][request_id], decisions[row.challenger][request_id])
            == row[1:3]
        ]
        label_counts = Counter(map(outcomes.get, swap_set_ids))
        assert (row.n_requests, row.n_payers, row.n_defaulters) == (
            len(swap_set_ids),
            label_counts[0],
            label_counts[1],
        )
        assert row.share_pct == pytest.approx(100 * len(swap_set_ids) / len(valid_ids))
        assert row.default_pct == (
            100 * label_counts[1] / (label_counts[0] + label_counts[1])
            if label_counts[0] + label_counts[1]
            else None
        )
        assert row.cost_change == compute_cost(
            row.challenger, swap_set_ids
        ) - compute_cost("boosted", swap_set_ids)
        assert row.total_cost_change == compute_cost(
            row.challenger, valid_ids
        ) - compute_cost("boosted", valid_ids)

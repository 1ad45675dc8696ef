"""Credit decision expressions, classification metrics and misclassification costs.

A refusal is the positive class: ``tp`` and ``fp`` count refused defaulters and payers, ``fn`` and ``tn`` approved ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from loanscope.schema import LABEL

REFUSE = "RECUSAR"
APPROVE = "APROVAR"

DEFAULT_THRESHOLD = 0.5
AUC_TARGET = 0.85

# Probability range that requires manual review, and the maximum distance from the threshold for a borderline case.
REVIEW_BAND = (0.50, 0.62)
BORDERLINE_DISTANCE = 0.02


@dataclass(frozen=True)
class MisclassificationCosts:
    """The cost of approving one defaulter (``fn``) and of refusing one payer (``fp``)."""

    fn: int
    fp: int


MONETARY_COSTS = MisclassificationCosts(fn=5000, fp=500)
UNIT_COSTS = MisclassificationCosts(fn=10, fp=1)


def decision(threshold: float | Column) -> Column:
    """Return ``REFUSE`` if ``proba`` is at or above the threshold, ``APPROVE`` if below, and null if it is null."""
    proba = col("proba")
    return when(proba >= threshold, REFUSE).when(proba < threshold, APPROVE)


def is_refused() -> Column:
    return col("decision") == REFUSE


def needs_review() -> Column:
    return col("proba").between(*REVIEW_BAND)


def is_borderline(threshold: float) -> Column:
    return F.abs(col("proba") - threshold) <= BORDERLINE_DISTANCE


def confusion_counts(refusal_condition: str) -> list[Column]:
    """Return the tp, fp, fn and tn aggregates for labelled rows, given the SQL condition for a refusal."""
    return [
        expr(f"count_if(({refusal_condition}) AND {LABEL} = 1) AS tp"),
        expr(f"count_if(({refusal_condition}) AND {LABEL} = 0) AS fp"),
        expr(f"count_if(NOT ({refusal_condition}) AND {LABEL} = 1) AS fn"),
        expr(f"count_if(NOT ({refusal_condition}) AND {LABEL} = 0) AS tn"),
    ]


def confusion_metrics(
    *names: str, costs: MisclassificationCosts = MONETARY_COSTS
) -> list[Column]:
    """Compute the named metrics from the tp, fp, fn and tn columns.

    Undefined precision, recall and F1 are 0; other undefined ratios are null. Savings use an approve-all baseline.
    """
    total = "(tp + fp + fn + tn)"
    approved = "(fn + tn)"
    refused = "(tp + fp)"
    defaulters, payers = "(tp + fn)", "(fp + tn)"
    cost = f"({costs.fn} * fn + {costs.fp} * fp)"
    approve_all_cost = f"({costs.fn} * {defaulters})"
    metric_exprs = {
        **{count: count for count in ("tp", "fp", "fn", "tn")},
        "n_rows": total,
        "n_payers": payers,
        "n_defaulters": defaulters,
        "n_refused": refused,
        "n_approved": approved,
        "precision_rate": f"coalesce(try_divide(tp, {refused}), 0)",
        "recall": f"coalesce(try_divide(tp, {defaulters}), 0)",
        "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
        "accuracy": f"try_divide(tp + tn, {total})",
        "approval_rate": f"try_divide({approved}, {total})",
        "approved_pct": f"try_divide(100D * {approved}, {total})",
        "refused_pct": f"try_divide(100D * {refused}, {total})",
        "payers_refused_pct": f"try_divide(100D * fp, {payers})",
        "defaulters_refused_pct": f"try_divide(100D * tp, {defaulters})",
        "book_default_pct": f"try_divide(100D * fn, {approved})",
        "principal_loss": f"{costs.fn} * fn",
        "margin_loss": f"{costs.fp} * fp",
        "cost": cost,
        "cost_units": f"{UNIT_COSTS.fn} * fn + {UNIT_COSTS.fp} * fp",
        "cost_per_client": f"try_divide({cost}, {total})",
        "approve_all_cost": approve_all_cost,
        "savings": f"{approve_all_cost} - {cost}",
        "savings_pct": f"try_divide(100D * ({approve_all_cost} - {cost}), {approve_all_cost})",
    }
    return [expr(f"{metric_exprs[name]} AS {name}") for name in names]


def meets_auc_target(auc_col: str = "auc") -> Column:
    return (col(auc_col) >= AUC_TARGET).alias("meets_goal")

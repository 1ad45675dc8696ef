"""Manual review: apply reviewers' verdicts to the model's decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from loanscope.functions.decisions import APPROVE, REFUSE, needs_review
from loanscope.schema import REQUEST, require_columns
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder

VERDICT_TYPES = {REQUEST: "bigint", "verdict": "string", "reviewed_at": "timestamp"}

_MODEL_DECISION_COLUMNS = [REQUEST, "proba", "model_decision", "needs_review"]


def merge_verdicts(
    folder: OutputFolder, decisions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Upsert ``decisions`` and ``verdicts`` into the keyed table ``final_decisions``, and return the table.

    The latest verdict determines a request's final decision, with ties resolved as a refusal; its ``status`` is then
    'confirmed' or 'overridden'. Without a verdict, the status is 'pending' if the request needs review and 'automatic'
    otherwise. The model's first decision is retained, and every distinct verdict is stored in the table ``verdicts``,
    so verdicts may arrive out of order. Verdicts that are incomplete, or whose request is still unknown or invalid, are
    written to ``quarantine``.
    """
    incoming = (
        require_columns(verdicts, VERDICT_TYPES, "the verdicts")
        .select(*VERDICT_TYPES)
        .distinct()
    )
    is_complete = (
        col("verdict").isin(APPROVE, REFUSE)
        & col(REQUEST).isNotNull()
        & col("reviewed_at").isNotNull()
    )
    verdict_table = KeyedTable(folder, "verdicts", list(VERDICT_TYPES))
    complete = incoming.filter(is_complete)
    verdict_table.upsert(
        complete.subtract(verdict_table.read()) if verdict_table.exists() else complete
    )

    decision_table = KeyedTable(folder, "final_decisions", [REQUEST])
    model_decisions = decisions.select(
        REQUEST, "proba", "decision", needs_review()
    ).toDF(*_MODEL_DECISION_COLUMNS)
    if decision_table.exists():
        existing = decision_table.read()
        model_decisions = existing.select(*_MODEL_DECISION_COLUMNS).union(
            model_decisions.join(existing, REQUEST, "left_anti")
        )
        decision_table.upsert(
            _apply_verdicts(model_decisions, verdict_table.read()).subtract(existing)
        )
    else:
        decision_table.upsert(_apply_verdicts(model_decisions, verdict_table.read()))

    unmatched = verdict_table.read().join(decision_table.read(), REQUEST, "left_anti")
    folder.write_table(
        "quarantine",
        unmatched.unionByName(incoming.filter(~coalesce(is_complete, lit(False)))),
    )
    return decision_table.read()


def _apply_verdicts(model_decisions: DataFrame, verdicts: DataFrame) -> DataFrame:
    latest = F.max(
        struct("reviewed_at", (col("verdict") == REFUSE).alias("is_refusal"), "verdict")
    ).alias("last")
    verdict = col("last.verdict")
    review_required = col("needs_review")
    status = when(
        verdict.isNull(), when(review_required, "pending").otherwise("automatic")
    )
    return model_decisions.join(
        verdicts.groupBy(REQUEST).agg(latest), REQUEST, "left"
    ).select(
        *_MODEL_DECISION_COLUMNS,
        status.when(verdict == col("model_decision"), "confirmed")
        .otherwise("overridden")
        .alias("status"),
        coalesce(verdict, when(~review_required, col("model_decision"))).alias(
            "final_decision"
        ),
        "last.reviewed_at",
    )

"""Batch scoring and decisioning of credit requests. No parameters are fitted on the requests.

Jobs use the stored production model or, if ``bundle`` is given, the model exported to that directory.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from loanscope.functions import notices
from loanscope.functions.decisions import (
    DEFAULT_THRESHOLD,
    decision,
    is_borderline,
    needs_review,
)
from loanscope.functions.validation import is_valid
from loanscope.models.explanations import assess
from loanscope.models.scoring import decide_requests, score_with_models
from loanscope.models.store import load_stored_models
from loanscope.operators.requests import (
    distinct_requests,
    invalid_requests,
    valid_requests,
)
from loanscope.operators.reviews import merge_verdicts
from loanscope.plans.inputs import load_requests_and_model
from loanscope.schema import CLIENT, MODEL, REQUEST
from loanscope.session import run_concurrently
from loanscope.sources.append_only_table import AppendOnlyTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_input_fields, read_table, repartition_if_small

_ASSESSMENT_COLUMNS = (
    MODEL,
    "model_fingerprint",
    "proba",
    "threshold",
    "decision",
    "is_consistent",
    "reasons",
)


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each applicant with every stored model, returning the probability, predicted class at 0.5 and decision."""
    applicants = repartition_if_small(read_table(spark, data_dir, "applicants"), CLIENT)
    return score_with_models(
        applicants, load_stored_models(spark, data_dir).values(), [CLIENT]
    ).select(
        CLIENT,
        MODEL,
        "proba",
        (col("proba") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        decision(col("threshold")).alias("decision"),
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route deduplicated requests to the ``valid`` and ``quarantine`` tables and return one row per invalid field."""
    folder = OutputFolder(spark, output)
    requests = read_table(spark, data_dir, "credit_requests")
    fields = read_input_fields(spark, data_dir)
    _, quarantine = run_concurrently(
        spark,
        lambda: folder.write_table("valid", valid_requests(requests, fields)),
        lambda: folder.write_table("quarantine", invalid_requests(requests, fields)),
    )
    return quarantine.select(REQUEST, inline("reasons"))


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Score deduplicated requests and write ``decisions``. Invalid requests get a null probability and decision."""
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    scored = decide_requests(
        distinct_requests(requests).withColumn("is_valid", is_valid(fields)), model
    )
    decisions = scored.selectExpr(
        REQUEST,
        CLIENT,
        "is_valid",
        "if(is_valid, proba, NULL) AS proba",
        "if(is_valid, decision, NULL) AS decision",
    )
    return OutputFolder(spark, output).write_table("decisions", decisions)


def manual_review_queue(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Return the borderline requests that need manual review before the decision is final."""
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    return (
        decide_requests(valid_requests(requests, fields), model)
        .filter(needs_review())
        .select(
            *(REQUEST, CLIENT, "usuario", "submitted_at", "proba", "decision"),
            (col("proba") - model.threshold).alias("distance"),
            is_borderline(model.threshold).alias("is_near_threshold"),
        )
    )


def assess_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Validate and score requests, then return the top five reasons for each decision.

    Writes decisions and their reasons to ``decisions``, and invalid requests to ``quarantine``.
    """
    decisions = _write_assessments(spark, data_dir, output, bundle)
    return decisions.select(REQUEST, "proba", "decision", inline("reasons")).select(
        REQUEST,
        "ranking",
        "proba",
        "decision",
        "feature",
        "feature_value",
        "contribution",
        "direction",
    )


def decision_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Append one audit record per decision with its user, timestamps, inputs, features, model and reasons.

    The ``audit_trail`` table is append-only and partitioned by UTC decision date. Each request is recorded once,
    so reruns and new models never change existing records.
    """
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    audit_table = AppendOnlyTable(
        OutputFolder(spark, output), "audit_trail", "decided_on"
    )
    now = datetime.now(UTC)
    records = assess(
        audit_table.unseen(valid_requests(requests, fields), REQUEST), model
    ).select(
        *(
            REQUEST,
            CLIENT,
            "usuario",
            "submitted_at",
            "raw_inputs",
            "features",
            *_ASSESSMENT_COLUMNS,
        ),
        lit(now).alias("decided_at"),
        lit(now.date()).alias("decided_on"),
    )
    return audit_table.append(records)


def serve_bundle(
    spark: SparkSession, data_dir: str, bundle: str, output: str | None = None
) -> DataFrame:
    """Score and explain each valid request using only an exported bundle, which may contain any model.

    Writes decisions, reasons and the model fingerprint to ``decisions``, and invalid requests to ``quarantine``.
    """
    return _write_assessments(spark, data_dir, output, bundle).selectExpr(
        REQUEST,
        MODEL,
        "model_fingerprint",
        "proba",
        "threshold limiar",
        "decision",
        "reasons.feature reason_features",
    )


def review_decisions(
    spark: SparkSession,
    data_dir: str,
    verdicts: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Merge reviewer verdicts into the model's decisions. Borderline requests stay pending until reviewed.

    ``verdicts`` is the path to a Parquet table with ``request_id``, ``verdict`` and ``reviewed_at`` columns.
    """
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    scored = decide_requests(valid_requests(requests, fields), model)
    return merge_verdicts(
        OutputFolder(spark, output), scored, spark.read.parquet(str(verdicts))
    )


def customer_decision_notices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Write a plain-language notice of each valid request's decision and its top three factors.

    If the explanation fails its consistency check, the notice is flagged ``is_withheld`` for analyst review.
    """
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    notices_df = assess(
        valid_requests(requests, fields), model, notices.N_FACTORS
    ).select(
        *(REQUEST, CLIENT, "submitted_at", "decision"),
        needs_review().alias("needs_review"),
        (~col("is_consistent")).alias("is_withheld"),
        col("reasons.feature").alias("main_features"),
        notices.notice_text().alias("notice"),
    )
    return OutputFolder(spark, output).write_table("notices", notices_df)


def _write_assessments(
    spark: SparkSession, data_dir: str, output: str | None, bundle: str | None
) -> DataFrame:
    folder = OutputFolder(spark, output)
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    assessments = assess(valid_requests(requests, fields), model).select(
        REQUEST, CLIENT, *_ASSESSMENT_COLUMNS
    )
    decisions, _ = run_concurrently(
        spark,
        lambda: folder.write_table("decisions", assessments),
        lambda: folder.write_table("quarantine", invalid_requests(requests, fields)),
    )
    return decisions

"""Streaming job entry points.

Each job incrementally reads new request files, updates its table in ``output`` and returns it. Results are independent
of micro-batch boundaries, arrival order and restarts, and late rows are never dropped.

A stream uses the stored production model or the one in the ``bundle`` directory, and fails if resumed with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct, when

from loanscope.functions.validation import validation_errors, is_valid
from loanscope.models.risk_model import RiskModel
from loanscope.models.scoring import decide_requests
from loanscope.models.store import fingerprint
from loanscope.operators.monitoring import Baseline, monthly_stability
from loanscope.plans.inputs import load_serving_model
from loanscope.plans.monitoring import fit_score_baseline
from loanscope.schema import CLIENT, INPUTS, REQUEST
from loanscope.session import run_concurrently
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_input_fields, read_table, small_table
from loanscope.streaming import views
from loanscope.streaming.arrivals import deduplicate_requests, read_table_stream
from loanscope.streaming.sinks import Pace, append_stream, upsert_stream

AVAILABLE_NOW = Pace()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once, with the same result as the batch job.

    The ``requests`` table has two partitions, written in a single commit: one for decisions, and a quarantine that
    holds invalid requests unchanged along with their validation errors.
    """
    folder = OutputFolder(spark, output)
    requests_df, fields, model = _open(folder, data_dir, pace, bundle)
    valid = col("is_valid")
    results_df = decide_requests(
        deduplicate_requests(requests_df).withColumn("is_valid", is_valid(fields)),
        model,
    ).select(
        *(REQUEST, CLIENT, "submitted_at"),
        when(valid, col("proba")).alias("proba"),
        when(valid, col("decision")).alias("decision"),
        when(~valid, struct(*requests_df.columns)).alias("request"),
        when(~valid, validation_errors(fields)).alias("reasons"),
        when(valid, "decided").otherwise("quarantined").alias("status"),
    )
    output_df = append_stream(
        folder, "requests", results_df, pace, partition_by=["status"]
    )
    return output_df.filter("status = 'decided'").select(
        REQUEST, CLIENT, "submitted_at", "proba", "decision"
    )


def stream_latest_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Upsert the latest decision per client. A late-arriving older request never overwrites a newer one."""
    folder = OutputFolder(spark, output)
    latest_df = views.latest_decisions(
        _decide_valid_requests(
            *_open(folder, data_dir, pace, bundle), CLIENT, "submitted_at"
        )
    )
    return upsert_stream(folder, "latest_decisions", latest_df, [CLIENT], pace)


def stream_daily_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Maintain daily counts of requests, late arrivals, invalid inputs, refusals and review cases."""
    folder = OutputFolder(spark, output)
    requests_df, fields, model = _open(folder, data_dir, pace, bundle)
    deduped_df = deduplicate_requests(
        requests_df.select(REQUEST, "submitted_at", "received_at", *INPUTS)
    )
    daily_df = views.daily_counts(
        decide_requests(deduped_df.withColumn("is_valid", is_valid(fields)), model)
    )
    return upsert_stream(folder, "daily_decisions", daily_df, ["submitted_on"], pace)


def stream_score_stability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Maintain the monthly population stability index (PSI) of the production score.

    The first run persists the baseline so that bin edges stay the same across restarts.
    """
    folder = OutputFolder(spark, output)
    requests_df, fields, model = _open(folder, data_dir, pace, bundle)
    if not folder.has("baseline"):
        fitted_baseline = fit_score_baseline(
            read_table(spark, data_dir, "applicants"), model
        )
        schema = "cuts map<string, array<double>>, shares map<string, array<double>>"
        folder.write_table(
            "baseline",
            small_table(
                spark, [(fitted_baseline.cuts, fitted_baseline.shares)], schema
            ),
        )
    baseline = Baseline(*folder.read_table("baseline").first())
    psi_df = monthly_stability(
        _decide_valid_requests(requests_df, fields, model, "submitted_at"), baseline
    )
    return upsert_stream(
        folder,
        "score_stability",
        psi_df.select("month_id", "n_requests", "psi"),
        ["month_id"],
        pace,
    )


def stream_outcome_costs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Match incoming outcome reports to incoming requests and upsert the realised cost of each decision."""
    folder = OutputFolder(spark, output)
    requests_df, fields, model = _open(folder, data_dir, pace, bundle)
    outcomes_df = read_table_stream(
        spark, data_dir, "loan_outcomes", pace.max_files_per_batch
    )
    costs_df = views.realised_costs(
        decide_requests(requests_df.filter(is_valid(fields)), model), outcomes_df
    )
    return upsert_stream(folder, "outcome_costs", costs_df, [REQUEST], pace)


def stream_decision_flips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bundle: str | None = None,
) -> DataFrame:
    """Alert on possible gaming: an analyst resubmits a refused client on the same day until the model approves."""
    folder = OutputFolder(spark, output)
    decisions_df = _decide_valid_requests(
        *_open(folder, data_dir, pace, bundle), CLIENT, "usuario", "submitted_at"
    )
    flips_df = views.decision_flips(decisions_df)
    return upsert_stream(
        folder, "decision_flips", flips_df, [CLIENT, "usuario", "submitted_on"], pace
    )


def _open(
    folder: OutputFolder, data_dir: str, pace: Pace, bundle: str | None
) -> tuple[DataFrame, list[Row], RiskModel]:
    spark = folder.spark
    fields, model = run_concurrently(
        spark,
        lambda: read_input_fields(spark, data_dir),
        lambda: load_serving_model(spark, data_dir, bundle),
    )
    folder.pin("model_fingerprint", fingerprint(model))
    return (
        read_table_stream(spark, data_dir, "credit_requests", pace.max_files_per_batch),
        fields,
        model,
    )


def _decide_valid_requests(
    df: DataFrame, fields: list[Row], model: RiskModel, *columns: str
) -> DataFrame:
    return decide_requests(
        deduplicate_requests(
            df.filter(is_valid(fields)).select(REQUEST, *columns, *INPUTS)
        ),
        model,
    )

"""Production model monitoring: drift, fairness, observed performance, and input changes by analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from loanscope.models.risk_model import RiskModel
from loanscope.models.scoring import decide_requests, decision_column, score
from loanscope.models.store import PRODUCTION_MODEL, load_stored_models
from loanscope.operators import monitoring
from loanscope.operators.outcomes import merge_reports, with_outcomes
from loanscope.operators.preparation import with_stated_income
from loanscope.operators.requests import input_changes, valid_requests
from loanscope.operators.swap_sets import swap_sets
from loanscope.plans.inputs import load_requests_and_model
from loanscope.schema import CLIENT, INPUTS, LABEL, REQUEST
from loanscope.session import checkpoint, run_concurrently
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_input_fields, read_table, repartition_if_small


def input_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input change between a client's consecutive submissions, to detect manipulation by analysts."""
    return input_changes(read_table(spark, data_dir, "credit_requests"))


def labelled_requests_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge outcome reports, even late or duplicate ones, into the keyed table ``labelled_requests``, and return it."""
    labelled_table = KeyedTable(
        OutputFolder(spark, output), "labelled_requests", [REQUEST]
    )
    merge_reports(
        labelled_table,
        _read_valid_requests(spark, data_dir),
        read_table(spark, data_dir, "loan_outcomes"),
    )
    return labelled_table.read()


def feature_stability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's monthly population stability index (PSI) for valid requests against the labelled history."""
    baseline, requests = run_concurrently(
        spark,
        lambda: monitoring.fit_baseline(
            with_stated_income(read_table(spark, data_dir, "applicants")), INPUTS
        ),
        lambda: with_stated_income(_read_valid_requests(spark, data_dir)),
    )
    return monitoring.monthly_stability(requests, baseline).drop("bins")


def score_stability_monthly(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Compute the monthly shift of requests across production score deciles, and the resulting PSI."""
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    baseline = fit_score_baseline(read_table(spark, data_dir, "applicants"), model)
    stability = monitoring.monthly_stability(
        decide_requests(valid_requests(requests, fields), model), baseline
    )
    return stability.selectExpr("month_id", "inline(bins)", "psi").filter(
        f"bin != {monitoring.NULL_BIN}"
    )


def fairness_report_monthly(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Compute monthly refusal rates, overall and among payers and defaulters, by age band, income decile and state."""
    return monitoring.monthly_fairness(
        _decisions_with_outcomes(spark, data_dir, bundle)
    )


def performance_monthly(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Evaluate the production model against observed outcomes: AUC, calibration and savings per submission month."""
    return monitoring.monthly_performance(
        _decisions_with_outcomes(spark, data_dir, bundle)
    )


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the swap sets of each stored challenger against the production model, and the cost of switching."""
    models = load_stored_models(spark, data_dir)
    requests = with_outcomes(
        _read_valid_requests(spark, data_dir),
        read_table(spark, data_dir, "loan_outcomes"),
    )
    production, *challengers = (
        decision_column(spark, model)
        for model in (models.pop(PRODUCTION_MODEL), *models.values())
    )
    decisions = with_stated_income(requests).select(
        LABEL, production, array(*challengers).cast("array<string>")
    )
    return swap_sets(
        decisions.toDF(LABEL, "production_decision", "challenger_decisions"),
        list(models),
    )


def fit_score_baseline(applicants: DataFrame, model: RiskModel) -> monitoring.Baseline:
    """Fit a drift baseline from the deciles of the model's scores on the labelled history."""
    scores = score(repartition_if_small(applicants, CLIENT), model).select("proba")
    return monitoring.fit_baseline(checkpoint(scores), ["proba"])


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(
        read_table(spark, data_dir, "credit_requests"),
        read_input_fields(spark, data_dir),
    )


def _decisions_with_outcomes(
    spark: SparkSession, data_dir: str, bundle: str | None
) -> DataFrame:
    requests, fields, model = load_requests_and_model(spark, data_dir, bundle)
    labelled = with_outcomes(
        valid_requests(requests, fields), read_table(spark, data_dir, "loan_outcomes")
    )
    return decide_requests(labelled, model)

"""Deployment bundle: a folder with a model, its preprocessor and its model card, verified for score parity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, lit

from loanscope.functions.decisions import (
    APPROVE,
    MONETARY_COSTS,
    REFUSE,
    confusion_counts,
    confusion_metrics,
)
from loanscope.models.explanations import assess, main_features
from loanscope.models.risk_model import RiskModel
from loanscope.models.scoring import decide_requests, score
from loanscope.models.store import fingerprint, load_models, save_models
from loanscope.operators.metrics import score_metrics
from loanscope.schema import INPUT_TYPES, INPUTS, MODEL, to_ddl
from loanscope.session import run_concurrently
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import small_table
from loanscope.sources.versions import is_finished

MAX_RELOAD_DIFFERENCE = 1e-5

# Synthetic applicants used to smoke test every bundle: case name, expected decision, then the ten inputs in order.
SMOKE_TEST_CASES = (
    ("approve", APPROVE, 65, 8000.0, 1.0, 0.05, 0.15, 3, 1, 0, 0, 0),
    ("refuse", REFUSE, 32, 2300.0, 4.0, 1.25, 0.85, 12, 0, 2, 1, 0),
    ("missing_and_code", REFUSE, 45, None, None, 0.75, 0.55, 8, 2, 98, 98, 98),
)

PROVENANCE_TYPES = {
    "settings": "string",
    "model_version": "string",
    "model_fingerprint": "string",
}
MODEL_CARD_TYPES = {
    MODEL: "string",
    "n_trees": "int",
    "limiar": "double",
    "mediana_renda_mensal": "double",
    "cost_fn": "bigint",
    "cost_fp": "bigint",
    "input_names": "array<string>",
    "feature_names": "array<string>",
    "base_log_odds": "double",
    "n_holdout": "bigint",
    "auc": "double",
    "average_precision": "double",
    "savings_pct": "double",
    "top_features": "array<string>",
    "parity_max_diff": "double",
    **PROVENANCE_TYPES,
}


def export_bundle(
    bundle: OutputFolder,
    model: RiskModel,
    applicants: DataFrame,
    scored_holdout: DataFrame,
    top_features: Sequence[str],
) -> DataFrame:
    """Write the bundle and return its model card, read back from storage.

    The card is written last and references the saved model, so a model that fails the parity check is never served.
    """
    spark = bundle.spark
    smoke_test_df = _build_smoke_test_df(spark)
    parity_df = applicants.select(*INPUTS).unionByName(smoke_test_df.select(*INPUTS))
    confusion_df = scored_holdout.agg(
        *confusion_counts(f"proba >= {model.threshold!r}D")
    )
    max_diff, cost_metrics, ranking_metrics = run_concurrently(
        spark,
        lambda: _save_and_verify(bundle, model, parity_df),
        confusion_df.select(*confusion_metrics("n_rows", "savings_pct")).first,
        lambda: score_metrics(
            scored_holdout.withColumn(MODEL, lit(model.name)), [MODEL]
        ).first(),
    )
    metrics = {
        "n_holdout": cost_metrics.n_rows,
        "auc": ranking_metrics.auc if ranking_metrics else None,
        "average_precision": (
            ranking_metrics.average_precision if ranking_metrics else 0.0
        ),
        "savings_pct": cost_metrics.savings_pct,
        "top_features": top_features,
        "parity_max_diff": max_diff,
    }
    bundle.write_report("probe_cases", decide_requests(smoke_test_df, model))
    return _write_model_card(bundle, model, metrics)


def export_bundle_without_metrics(bundle: OutputFolder, model: RiskModel) -> DataFrame:
    """Export a bundle without historical data or holdout metrics, checking parity on the smoke test cases only."""
    return _write_model_card(
        bundle,
        model,
        {
            "parity_max_diff": _save_and_verify(
                bundle, model, _build_smoke_test_df(bundle.spark)
            )
        },
    )


def load_bundle(bundle: OutputFolder) -> RiskModel:
    """Load the model referenced by the bundle's latest model card. Nothing outside the folder is read."""
    card = (
        bundle.spark.read.schema(to_ddl(MODEL_CARD_TYPES))
        .json(bundle.current("model_card").path)
        .first()
    )
    if not (
        card
        and is_finished(
            model_location := bundle.location / "model" / str(card.model_version)
        )
    ):
        raise FileNotFoundError(
            f"{bundle.location} lacks the model that its card describes"
        )
    model = load_models(model_location).get(card[MODEL])
    if (
        not model
        or card.feature_names != model.feature_names
        or card.model_fingerprint != fingerprint(model)
    ):
        raise ValueError(
            f"the model in {bundle.location} is not the one that its card describes"
        )
    return model


def release_report(bundle: OutputFolder) -> DataFrame:
    """Run the smoke test cases against a bundle, then write and return its ``release_check`` report.

    A case has ``passed`` if it gets the expected decision and its explanation sums to its score (``adds_up``).
    """
    assessed_df = assess(_build_smoke_test_df(bundle.spark), load_bundle(bundle))
    passed = col("is_consistent") & (col("decision") == col("expected"))
    report_df = assessed_df.select(
        *(MODEL, "case_name", "proba", "decision", "expected"),
        main_features().alias("reason_features"),
        col("is_consistent").alias("adds_up"),
        passed.alias("passed"),
        bool_and(passed).over(Window.partitionBy(MODEL)).alias("is_released"),
    )
    return bundle.write_report("release_check", report_df)


def _build_smoke_test_df(spark: SparkSession) -> DataFrame:
    return small_table(
        spark,
        SMOKE_TEST_CASES,
        to_ddl({"case_name": "string", "expected": "string", **INPUT_TYPES}),
    )


def _write_model_card(
    bundle: OutputFolder, model: RiskModel, metrics: Mapping[str, object]
) -> DataFrame:
    card = {
        MODEL: model.name,
        "n_trees": len(model.trees),
        "limiar": model.threshold,
        "mediana_renda_mensal": model.preparation.median_income,
        "cost_fn": MONETARY_COSTS.fn,
        "cost_fp": MONETARY_COSTS.fp,
        "input_names": INPUTS,
        "feature_names": model.feature_names,
        "base_log_odds": model.expected_margin(),
        "settings": model.settings,
        "model_version": bundle.current("model").name,
        "model_fingerprint": fingerprint(model),
        **metrics,
    }
    return bundle.write_json(
        "model_card",
        small_table(
            bundle.spark, [[*map(card.get, MODEL_CARD_TYPES)]], to_ddl(MODEL_CARD_TYPES)
        ),
    )


def _save_and_verify(bundle: OutputFolder, model: RiskModel, df: DataFrame) -> float:
    """Save and reload the model, verify score parity on ``df``, and return the maximum absolute difference."""
    save_models(bundle, "model", [model])
    reloaded = load_models(bundle.current("model"))[model.name]
    scored_df = score(score(df, model, "original"), reloaded, "reloaded")
    max_diff = scored_df.selectExpr(
        "coalesce(max(abs(original - reloaded)), 0)"
    ).first()[0]
    if not max_diff < MAX_RELOAD_DIFFERENCE:
        raise ArithmeticError(
            f"the reloaded model differs by {max_diff:g} in probability"
        )
    return max_diff

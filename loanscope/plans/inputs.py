"""Shared helpers for loading and preparing job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from loanscope.models.bundle import load_bundle
from loanscope.models.risk_model import RiskModel
from loanscope.models.store import load_production_model
from loanscope.operators.preparation import to_labelled_points, fit_preparation
from loanscope.operators.split import Split, find_split
from loanscope.schema import CLIENT
from loanscope.session import checkpoint, run_concurrently
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_input_fields, read_table, repartition_if_small


def split_applicants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Split]:
    """Return the labelled history and its train/holdout split."""
    applicants = read_table(spark, data_dir, "applicants")
    return applicants, find_split(applicants)


def checkpointed_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the train rows, checkpointed for reuse, and all applicants with their split assignment."""
    applicants, split = split_applicants(spark, data_dir)
    applicants = repartition_if_small(applicants, CLIENT)
    return checkpoint(split.train(applicants)), split.assign(applicants)


def folded_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the train rows with fold assignments, checkpointed for reuse, and the lazily evaluated holdout."""
    applicants, split = split_applicants(spark, data_dir)
    return checkpoint(
        repartition_if_small(split.train_with_folds(applicants), CLIENT)
    ), repartition_if_small(split.holdout(applicants), CLIENT)


def train_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train rows with preprocessed and imputed features."""
    applicants, split = split_applicants(spark, data_dir)
    train = split.train(applicants)
    return to_labelled_points(
        repartition_if_small(train, CLIENT), fit_preparation(train)
    )


def load_applicants_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Split, RiskModel]:
    """Return the labelled history, its split and the production model."""
    (applicants, split), model = run_concurrently(
        spark,
        lambda: split_applicants(spark, data_dir),
        lambda: load_production_model(spark, data_dir),
    )
    return repartition_if_small(applicants, CLIENT), split, model


def load_serving_model(
    spark: SparkSession, data_dir: str, bundle_dir: str | None
) -> RiskModel:
    """Load the model from ``bundle_dir`` if given, otherwise the stored production model."""
    return (
        load_bundle(OutputFolder(spark, bundle_dir))
        if bundle_dir
        else load_production_model(spark, data_dir)
    )


def load_requests_and_model(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> tuple[DataFrame, list[Row], RiskModel]:
    """Load the request log, the form's validation rules and the serving model."""
    requests, fields, model = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "credit_requests"),
        lambda: read_input_fields(spark, data_dir),
        lambda: load_serving_model(spark, data_dir, bundle_dir),
    )
    return requests, fields, model

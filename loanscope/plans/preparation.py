"""Train/holdout splitting and feature engineering. All parameters are fitted on the training set only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loanscope.functions.features import FeaturePreprocessor, interaction_sql
from loanscope.models.store import load_stored_preprocessor
from loanscope.operators import preparation, segments
from loanscope.operators.requests import distinct_requests
from loanscope.operators.split import N_FOLDS, split_balance
from loanscope.plans.inputs import split_applicants
from loanscope.schema import (
    CLIENT,
    FEATURES,
    HOLDOUT,
    INCOME,
    LABEL,
    REQUEST,
    SPLIT,
    TRAIN,
)
from loanscope.session import checkpoint, run_concurrently
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table, small_table, repartition_if_small

ALL_FOLDS = -1


def stratified_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applicants 75/25, stratified by label, and assign a fold to each training row."""
    applicants, split = split_applicants(spark, data_dir)
    return split.assign_with_folds(applicants.select(CLIENT, LABEL)).select(
        CLIENT, LABEL, SPLIT, "fold"
    )


def split_balance_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and default rate of each split, with the prior and class weights used in training."""
    applicants, split = split_applicants(spark, data_dir)
    return split_balance(split.assign(applicants))


def prepare_training_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split applicants, fit the preprocessor on the training set, and write both splits with their 15 features.

    Writes the ``prepared`` table, each split as CSV, the fitted ``parameters`` for later runs, and a balance report.
    """
    folder = OutputFolder(spark, output)
    applicants, split = split_applicants(spark, data_dir)
    preprocessor = preparation.fit_preparation(split.train(applicants))
    features = preparation.prepare(
        split.assign(repartition_if_small(applicants, CLIENT)),
        preprocessor,
        [CLIENT, SPLIT, LABEL],
    )
    prepared = folder.write_table("prepared", features, partition_by=[SPLIT])
    run_concurrently(
        spark,
        lambda: folder.write_csv(
            TRAIN, prepared.filter(col(SPLIT) == TRAIN).drop(SPLIT)
        ),
        lambda: folder.write_csv(
            HOLDOUT, prepared.filter(col(SPLIT) == HOLDOUT).drop(SPLIT)
        ),
        lambda: folder.write_table(
            "parameters", preparation.parameter_table(spark, preprocessor)
        ),
        lambda: folder.write_report(
            "split_balance", split_balance(prepared).orderBy(SPLIT)
        ),
    )
    return prepared


def fit_preparation_params(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and return preprocessing ``parameters`` for the full training set (fold -1) and excluding each fold."""
    applicants, split = split_applicants(spark, data_dir)
    train = checkpoint(split.train_with_folds(applicants.select(CLIENT, LABEL, INCOME)))
    left_out_folds = range(ALL_FOLDS, N_FOLDS)
    summaries = preparation.summarise_subsets(
        train, [expr(f"fold != {fold}") for fold in left_out_folds]
    )
    parameters = small_table(
        spark,
        [
            (
                fold,
                stats.n_rows,
                stats.n_incomes,
                *preparation.parameter_values(FeaturePreprocessor(stats.median_income)),
            )
            for fold, stats in zip(left_out_folds, summaries, strict=True)
        ],
        f"left_out_fold int, n_rows bigint, n_incomes bigint, {preparation.PARAMETER_SCHEMA}",
    )
    return OutputFolder(spark, output).write_table("parameters", parameters.coalesce(1))


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the production model's preprocessor to deduplicated requests, keeping their other columns."""
    return preparation.prepare(
        _read_requests(spark, data_dir),
        load_stored_preprocessor(spark, data_dir),
        [REQUEST],
    )


def impute_remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess deduplicated requests and impute any remaining null features with training medians."""
    applicants, split = split_applicants(spark, data_dir)
    preprocessor = preparation.fit_filled_preparation(split.train(applicants))
    prepared = preparation.prepare(
        _read_requests(spark, data_dir), preprocessor
    ).select(REQUEST, *FEATURES)
    return preparation.fill_nulls(prepared, preprocessor)


def prepared_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile preprocessed training features (nulls, range, mean, sum, median) to verify imputation, caps and flags."""
    applicants, split = split_applicants(spark, data_dir)
    train = split.train(applicants)
    return preparation.feature_summary(
        preparation.prepare(train, preparation.fit_preparation(train))
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each applicant's total and worst delinquency and two financial interactions from preprocessed features."""
    applicants, split = split_applicants(spark, data_dir)
    exprs = interaction_sql(
        preparation.fit_preparation(split.train(applicants)).feature_sql()
    )
    return split.assign(applicants).selectExpr(
        CLIENT, SPLIT, *(f"{sql} AS {name}" for name, sql in exprs.items())
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per training decile, and information value, for the four continuous inputs."""
    applicants, split = split_applicants(spark, data_dir)
    return segments.evidence_by_decile(
        split.train(applicants), segments.CONTINUOUS_INPUTS
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard-scaled and robust-scaled features for each applicant."""
    applicants, split = split_applicants(spark, data_dir)
    prepared = preparation.prepare(
        split.assign(applicants), preparation.fit_preparation(split.train(applicants))
    )
    scalers = preparation.fit_scalers(prepared.filter(col(SPLIT) == TRAIN))
    return preparation.scale(prepared, scalers).select(
        CLIENT, "scaler", SPLIT, *FEATURES
    )


def winsorize_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each applicant's heavy-tailed inputs at the training set's 99th percentile instead of at fixed values."""
    applicants, split = split_applicants(spark, data_dir)
    caps = preparation.fit_upper_caps(
        split.train(applicants), preparation.HEAVY_TAILED_INPUTS
    )
    return preparation.apply_upper_caps(split.assign(applicants), caps).select(
        CLIENT, SPLIT, *caps
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.with_stated_income(
        distinct_requests(read_table(spark, data_dir, "credit_requests"))
    )

"""Model evaluation jobs, based on backtest scores for loans with known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, when

from loanscope.functions.arithmetic import safe_divide
from loanscope.functions.decisions import confusion_metrics, meets_auc_target
from loanscope.operators import metrics
from loanscope.operators.binned_metrics import binned_ranking_metrics
from loanscope.operators.reports import report_rank
from loanscope.schema import HOLDOUT, MODEL, SPLIT, TRAIN
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table

_GROUP_KEYS = (MODEL, SPLIT)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_scores")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy and 10:1 cost per model and split, at threshold 0.5."""
    metric_names = (
        "n_rows",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision_rate",
        "recall",
        "f1",
        "accuracy",
        "cost_units",
    )
    return metrics.confusion(_read_scores(spark, data_dir), _GROUP_KEYS).select(
        *_GROUP_KEYS, *confusion_metrics(*metric_names)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split, and whether it meets the target."""
    metrics_df = metrics.score_metrics(_read_scores(spark, data_dir), _GROUP_KEYS)
    return metrics_df.select(
        *_GROUP_KEYS,
        *confusion_metrics("n_defaulters", "n_payers"),
        "auc",
        meets_auc_target(),
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision per model and split, with the default rate as a constant-score baseline."""
    metrics_df = metrics.score_metrics(_read_scores(spark, data_dir), _GROUP_KEYS)
    default_rate = safe_divide("tp + fn", "tp + fp + fn + tn").alias("default_rate")
    return metrics_df.select(
        *_GROUP_KEYS, "n_scores", default_rate, "average_precision"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC within 0.001 and average precision within 0.005, without sorting the scores."""
    return binned_ranking_metrics(_read_scores(spark, data_dir), _GROUP_KEYS)


def brier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration: predicted and observed default rate per score band, and Brier scores."""
    return metrics.calibration(_read_scores(spark, data_dir), _GROUP_KEYS)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, F1, accuracy and cost of each model's out-of-fold scores, per fold and pooled as fold -1."""
    return metrics.metrics_by_fold(
        _read_scores(spark, data_dir).filter(col(SPLIT) == TRAIN), [MODEL]
    )


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean fold AUC within each family, then rank each family's best model against the others."""
    keys = [MODEL, "familia"]
    by_fold = metrics.metrics_by_fold(
        _read_scores(spark, data_dir).filter(col(SPLIT) == TRAIN), keys, pooled=False
    )
    order_by = metrics.mean_auc_desc(), MODEL
    is_winner = col("family_rank") == 1
    return (
        metrics.summarise_folds(by_fold, keys)
        .select(*keys, "n_folds", "auc_mean", "auc_std", "cost_sum")
        .withColumn(
            "family_rank",
            row_number().over(Window.partitionBy("familia").orderBy(*order_by)),
        )
        .withColumn(
            "winner_rank", when(is_winner, report_rank(is_winner.desc(), *order_by))
        )
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each model's holdout ranking metrics, Brier score, F1 and train-holdout AUC gap, best first."""
    metrics_df = metrics.score_metrics(_read_scores(spark, data_dir), _GROUP_KEYS)
    train_auc = F.max(when(col(SPLIT) == TRAIN, col("auc"))).over(
        Window.partitionBy(MODEL)
    )
    comparison = (
        metrics_df.withColumn("train_auc", train_auc)
        .filter(col(SPLIT) == HOLDOUT)
        .select(
            MODEL,
            *confusion_metrics("n_rows"),
            *("auc", "average_precision", "brier"),
            *confusion_metrics("f1"),
            "train_auc",
            expr("train_auc - auc AS auc_gap"),
            meets_auc_target(),
            report_rank(desc("auc"), MODEL).alias("ranking"),
        )
    )
    return OutputFolder(spark, output).write_report(
        "model_comparison", comparison.orderBy("ranking")
    )

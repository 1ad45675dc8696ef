"""Ranking, classification and calibration metrics for default predictions.

The functions take ``scores_df``: rows with the label, ``proba`` and non-null grouping ``keys``, such as model and
population. Rows with a null probability are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from loanscope.functions.decisions import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    confusion_metrics,
)
from loanscope.operators.running import (
    RANGE_ID,
    range_bounds,
    running_sums,
    with_range_id,
)
from loanscope.schema import LABEL

POOLED_FOLD = -1


def threshold_grid_index(n_steps: int) -> Column:
    """Return the largest k for which ``proba >= k / n_steps`` in double precision."""
    nearest_index = f"rint(proba * {n_steps})"
    return expr(f"int({nearest_index}) - int({nearest_index} / {n_steps} > proba)")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``payers`` and ``defaulters``."""
    # Computing payers as a difference requires both counts, so plan branches that only use payers reuse the shuffle.
    return [
        expr(f"count(*) - count_if({LABEL} = 1) AS payers"),
        expr(f"count_if({LABEL} = 1) AS defaulters"),
    ]


def confusion(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count tp, fp, fn and tn per group, treating scores at or above ``threshold`` as refusals."""
    return (
        scores_df.filter("proba IS NOT NULL")
        .groupBy(*keys)
        .agg(*confusion_counts(f"proba >= {threshold!r}D"))
    )


def score_metrics(
    scores_df: DataFrame, keys: Sequence[str], bounds: Sequence[float] | None = None
) -> DataFrame:
    """Compute exact ``auc``, ``average_precision``, ``brier``, ``n_scores`` and confusion counts at 0.5 per group.

    Rows are pre-aggregated by distinct score to collapse ties before the shuffle. The distinct scores are then
    range-partitioned and sorted, so one model's scores can be processed by many tasks.
    """
    bucketed_df = with_range_id(
        scores_df.filter("proba IS NOT NULL").select(*keys, LABEL, "proba"),
        "proba",
        bounds,
    )
    counts_df = bucketed_df.groupBy(*keys, RANGE_ID, "proba").agg(*class_counts())
    cumulative_df = running_sums(counts_df, keys, ["proba"], ["defaulters", "payers"])

    true_positives = "(defaulters_total - defaulters_before)"
    precision = (
        f"({true_positives} / ({true_positives} + payers_total - payers_before))"
    )
    payers_ranked_below = "(payers_before + payers / 2)"
    predicts_default = f"proba >= {DEFAULT_THRESHOLD}D"
    return cumulative_df.groupBy(*keys).agg(
        expr(
            f"try_divide(sum(defaulters * {payers_ranked_below}), double(sum(defaulters)) * sum(payers)) AS auc"
        ),
        expr(
            f"coalesce(try_divide(sum(defaulters * {precision}), sum(defaulters)), 0) AS average_precision"
        ),
        expr(
            "sum(defaulters * pow(1 - proba, 2) + payers * pow(proba, 2)) / sum(defaulters + payers) AS brier"
        ),
        expr("count(*) AS n_scores"),
        expr(f"sum(if({predicts_default}, defaulters, 0)) AS tp"),
        expr(f"sum(if({predicts_default}, payers, 0)) AS fp"),
        expr(f"sum(if({predicts_default}, 0, defaulters)) AS fn"),
        expr(f"sum(if({predicts_default}, 0, payers)) AS tn"),
    )


def metrics_by_fold(
    scores_df: DataFrame, keys: Sequence[str], pooled: bool = True
) -> DataFrame:
    """Compute AUC, F1, accuracy and 10:1 cost per group and fold. ``pooled`` adds all folds combined as fold -1."""
    scores_df = scores_df.filter("fold IS NOT NULL")
    bounds = range_bounds(scores_df, "proba")
    if pooled:
        scores_df = scores_df.withColumn(
            "fold", expr(f"explode(array(fold, {POOLED_FOLD}))")
        )
    return score_metrics(scores_df, [*keys, "fold"], bounds).select(
        *keys,
        "fold",
        *confusion_metrics("n_rows"),
        "auc",
        *confusion_metrics("f1", "accuracy", "cost_units"),
    )


def summarise_folds(fold_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise ``metrics_by_fold`` per group: mean and population standard deviation of folds, and pooled metrics."""
    fold_filter = f"FILTER (WHERE fold != {POOLED_FOLD})"
    pooled_filter = f"FILTER (WHERE fold = {POOLED_FOLD})"
    metric_aggs = [
        expr(sql)
        for metric in ("auc", "f1", "accuracy")
        for sql in (
            f"avg({metric}) {fold_filter} AS {metric}_mean",
            f"stddev_pop({metric}) {fold_filter} AS {metric}_std",
            f"max({metric}) {pooled_filter} AS pooled_{metric}",
        )
    ]
    return fold_metrics_df.groupBy(*keys).agg(
        expr(f"sum(n_rows) {fold_filter} AS n_scored"),
        expr(f"int(count(auc) {fold_filter}) AS n_folds"),
        expr(
            f"map_from_entries(collect_list(struct(fold, auc)) {fold_filter}) AS auc_by_fold"
        ),
        expr(f"sum(cost_units) {fold_filter} AS cost_sum"),
        expr(f"avg(cost_units) {fold_filter} AS cost_mean"),
        *metric_aggs,
    )


def mean_auc_desc() -> Column:
    """Return the candidate sort order: mean AUC descending, nulls last. Values equal to five decimals are ties."""
    return F.round("auc_mean", 5).desc_nulls_last()


def calibration(
    scores_df: DataFrame, keys: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute mean score, default rate and Brier score per equal-width band, plus each group's overall Brier score."""
    band_col = least(threshold_grid_index(n_bands), lit(n_bands - 1)).alias("band")
    bands_df = (
        scores_df.filter("proba IS NOT NULL")
        .groupBy(*keys, band_col)
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(proba) AS mean_proba"),
            expr(f"avg({LABEL}) AS default_rate"),
            expr(f"avg(pow(proba - {LABEL}, 2)) AS band_brier"),
        )
    )
    w = Window.partitionBy(*keys)
    return bands_df.withColumn(
        "brier", F.sum(expr("band_brier * n_rows")).over(w) / F.sum("n_rows").over(w)
    )

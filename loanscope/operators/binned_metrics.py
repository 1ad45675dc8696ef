"""Histogram-based ROC AUC and average precision with guaranteed error bounds, for datasets too large to sort."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, lit, try_divide, zeroifnull

from loanscope.operators.metrics import class_counts
from loanscope.operators.running import RANGE_ID, with_range_id
from loanscope.schema import LABEL
from loanscope.sources.tables import collect_small

INITIAL_BINS = 2048
SPLITS_PER_REFINEMENT = 32


def binned_ranking_metrics(
    scores_df: DataFrame,
    keys: Sequence[str],
    auc_tolerance: float = 0.001,
    precision_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate each group's ``auc`` and ``average_precision`` within the given absolute tolerances, with exact counts.

    Only the order of scores within a bin is unknown, so the best- and worst-case orderings bound each metric, and
    the midpoint is reported. While the bounds are too wide, high-error bins are split and the scores re-aggregated.
    Well-distributed scores need one pass, and only aggregates are shuffled.
    """
    scores_df = scores_df.filter("proba IS NOT NULL").select(*keys, LABEL, "proba")
    edges = np.linspace(0, 1, INITIAL_BINS + 1)
    while True:
        bins_df = (
            with_range_id(scores_df, "proba", edges.tolist())
            .groupBy(*keys, RANGE_ID)
            .agg(*class_counts(), expr("min(proba) AS low"), expr("max(proba) AS high"))
        )
        estimates_df = _estimate_metrics(
            _add_bin_metric_bounds(bins_df, keys),
            keys,
            auc_tolerance,
            precision_tolerance,
        )
        table = collect_small(estimates_df)
        coarse_bins = [
            interval
            for intervals in table["coarse_bins"].to_pylist()
            for interval in intervals
        ]
        if not coarse_bins:
            return scores_df.sparkSession.createDataFrame(
                table, estimates_df.schema
            ).drop("coarse_bins")
        new_edges = [
            np.linspace(low, high, SPLITS_PER_REFINEMENT + 1)
            for low, high in coarse_bins
        ]
        edges = np.unique(np.concatenate([edges, *new_edges]))


def _add_bin_metric_bounds(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add lower and upper bounds on each bin's contribution to its group's AUC and average precision."""
    group_window = Window.partitionBy(*keys)
    higher_bins_window = group_window.orderBy(desc(RANGE_ID)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_df = bins_df.withColumns(
        {
            "tp": zeroifnull(F.sum("defaulters").over(higher_bins_window)),
            "fp": zeroifnull(F.sum("payers").over(higher_bins_window)),
            "all_payers": F.sum("payers").over(group_window),
            "recall": try_divide("defaulters", F.sum("defaulters").over(group_window)),
        }
    )
    tied_payers = "if(low = high, payers, 0)"
    # Precision is lowest at a bin's first defaulter if all its payers rank higher, and highest at its last if none do.
    min_tp = "(tp + if(low < high, 1, defaulters))"
    max_tp = "(tp + defaulters)"
    return cumulative_df.selectExpr(
        "*",
        f"recall * try_divide(all_payers - fp - payers + {tied_payers} / 2, all_payers) AS auc_least",
        f"recall * try_divide(all_payers - fp - {tied_payers} / 2, all_payers) AS auc_most",
        f"coalesce(recall * try_divide({min_tp}, {min_tp} + fp + payers), 0) AS precision_least",
        f"coalesce(recall * try_divide({max_tp}, {max_tp} + fp + {tied_payers}), 0) AS precision_most",
    )


def _estimate_metrics(
    bounds_df: DataFrame,
    keys: Sequence[str],
    auc_tolerance: float,
    precision_tolerance: float,
) -> DataFrame:
    """Aggregate each group's metrics, listing in ``coarse_bins`` the intervals to split if a tolerance is exceeded."""
    group_window = Window.partitionBy(*keys)
    needs_split = lit(False)
    for metric, tolerance in (
        ("auc", auc_tolerance),
        ("precision", precision_tolerance),
    ):
        bin_error = expr(f"if(low < high, ({metric}_most - {metric}_least) / 2, 0)")
        needs_split |= (F.sum(bin_error).over(group_window) > tolerance) & (
            bin_error > avg(bin_error).over(group_window) / 4
        )
    return (
        bounds_df.withColumn("to_blame", needs_split)
        .groupBy(*keys)
        .agg(
            expr("sum(defaulters + payers) AS n_rows"),
            expr("sum(defaulters) AS n_defaulters"),
            expr(
                "if(sum(auc_least) IS NULL, NULL, least(sum(auc_least + auc_most) / 2, 1)) AS auc"
            ),
            expr(
                "least(sum(precision_least + precision_most) / 2, 1) AS average_precision"
            ),
            expr("collect_list(if(to_blame, array(low, high), NULL)) AS coarse_bins"),
        )
    )

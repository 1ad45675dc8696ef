"""Monthly monitoring of the production model: drift, fairness and performance against observed outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit

from loanscope.functions.arithmetic import count_cuts_below, double_sql, percent
from loanscope.functions.calendar import utc_month
from loanscope.functions.decisions import (
    confusion_counts,
    confusion_metrics,
    is_refused,
    meets_auc_target,
)
from loanscope.functions.features import STATED_INCOME_SQL
from loanscope.functions.segments import UNKNOWN, age_band, state_code
from loanscope.operators.metrics import score_metrics
from loanscope.operators.quantiles import decile_cuts, unpivot_values
from loanscope.schema import LABEL
from loanscope.session import checkpoint
from loanscope.sources.tables import small_table

NULL_BIN = -1
BINS = range(NULL_BIN, 10)
MIN_BIN_SHARE = 0.0001


@dataclass(frozen=True)
class Baseline:
    """Reference distribution per monitored column: decile cut points and the share of rows in each of ``BINS``."""

    cuts: dict[str, list[float]]
    shares: dict[str, list[float | None]]


def fit_baseline(df: DataFrame, columns: Sequence[str]) -> Baseline:
    deciles = decile_cuts(unpivot_values(df, columns))
    cuts = {name: deciles.get(name, []) for name in columns}
    bin_counts = dict(_count_bins(df, cuts).collect())
    shares = {
        name: [n / sum(bin_counts[name]) for n in bin_counts[name]]
        for name in bin_counts
    }
    return Baseline(
        cuts, {name: shares.get(name, [None] * len(BINS)) for name in columns}
    )


def monthly_stability(requests_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the population stability index ``psi`` per monitored column and month, with per-bin terms in ``bins``.

    Uses a single aggregation, so it supports both streaming and batch input.
    """
    counts_df = _count_bins(
        requests_df, baseline.cuts, utc_month("submitted_at").alias("month_id")
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(double_sql, shares))})"
        for name, shares in baseline.shares.items()
    )
    actual = f"greatest(n / n_requests, {MIN_BIN_SHARE}D)"
    expected = f"greatest(shares[i], {MIN_BIN_SHARE}D)"
    bins_sql = f"""transform(counts, (n, i) -> struct(
        i + {NULL_BIN} AS bin,
        n AS n_requests,
        n / n_requests AS actual_share,
        shares[i] AS expected_share,
        ({actual} - {expected}) * ln({actual} / {expected}) AS psi_term))"""
    return (
        counts_df.selectExpr(
            "*", "reduce(counts, 0L, (total, n) -> total + n) AS n_requests"
        )
        .selectExpr("*", f"CASE column_name {when_clauses} END AS shares")
        .selectExpr("month_id", "column_name", "n_requests", f"{bins_sql} AS bins")
        .selectExpr(
            "*", "reduce(bins.psi_term, 0D, (total, term) -> total + term) AS psi"
        )
    )


def _count_bins(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], *group_cols: Column
) -> DataFrame:
    """Count the rows in each of ``BINS``, returning one ``counts`` array per group and column."""
    bin_cols = (
        coalesce(count_cuts_below(name, edges), lit(NULL_BIN)).alias(name)
        for name, edges in cuts.items()
    )
    binned_df = df.select(*group_cols, *bin_cols)
    keys = binned_df.columns[: len(group_cols)]
    counts_sql = ", ".join(f"count_if(bin = {bin_index})" for bin_index in BINS)
    unpivoted_df = binned_df.unpivot(keys, list(cuts), "column_name", "bin")
    return unpivoted_df.groupBy(*keys, "column_name").agg(
        expr(f"array({counts_sql}) AS counts")
    )


def monthly_fairness(decisions_df: DataFrame) -> DataFrame:
    """Compute monthly refusal rates by age band, state and within-month income decile from decisions and outcomes."""
    applicants_df = checkpoint(
        decisions_df.select(
            utc_month("submitted_at").alias("month_id"),
            age_band().alias("age"),
            state_code().alias("uf"),
            expr(f"{STATED_INCOME_SQL} AS stated_income"),
            is_refused().alias("is_refused"),
            LABEL,
        )
    )
    cuts = decile_cuts(
        applicants_df.selectExpr(
            "month_id AS series", "stated_income AS value", "1L AS weight"
        )
    )
    monthly_cuts_df = small_table(
        applicants_df.sparkSession, cuts.items(), "month_id string, cuts array<double>"
    )
    decile_sql = " + ".join(
        ["1", *(f"int(cuts[{i}] < stated_income)" for i in range(9))]
    )
    counts_df = (
        applicants_df.join(broadcast(monthly_cuts_df), "month_id", "left")
        .selectExpr("*", f"coalesce(string({decile_sql}), '{UNKNOWN}') AS income")
        .unpivot(
            ["month_id", "is_refused", LABEL],
            ["age", "income", "uf"],
            "dimension",
            "segment",
        )
        .groupBy("month_id", "dimension", "segment")
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(is_refused) AS n_refused"),
            *confusion_counts("is_refused"),
        )
    )
    return counts_df.select(
        *("month_id", "dimension", "segment", "n_requests", "n_refused"),
        percent("n_refused", "n_requests").alias("refused_pct"),
        *confusion_metrics(
            "n_payers", "n_defaulters", "payers_refused_pct", "defaulters_refused_pct"
        ),
    )


def monthly_performance(decisions_df: DataFrame) -> DataFrame:
    """Compute AUC, Brier score, cost and savings per submission month for decisions with a known outcome."""
    requests_df = checkpoint(
        decisions_df.select(
            utc_month("submitted_at").alias("month_id"),
            "proba",
            is_refused().alias("is_refused"),
            LABEL,
        )
    )
    counts_df = requests_df.groupBy("month_id").agg(
        expr("count(*) AS n_requests"),
        count(LABEL).alias("n_labelled"),
        *confusion_counts("is_refused"),
    )
    metrics_df = score_metrics(
        requests_df.filter(f"{LABEL} IS NOT NULL"), ["month_id"]
    ).select("month_id", "auc", "brier")
    return counts_df.join(metrics_df, "month_id", "left").select(
        *("month_id", "n_requests", "n_labelled", "auc"),
        meets_auc_target(),
        "brier",
        *confusion_metrics("fn", "fp", "cost", "savings_pct"),
    )

"""Views maintained by the streaming jobs, each defined as a single aggregation.

Count, min and max are independent of row order and batching, and Spark partially aggregates them before the shuffle.
Late rows and skewed client keys therefore need no special handling, and the views also work on batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, struct, when

from loanscope.functions.calendar import utc_date
from loanscope.functions.decisions import (
    APPROVE,
    MONETARY_COSTS,
    REFUSE,
    is_refused,
    needs_review,
)
from loanscope.operators.outcomes import latest_report_aggregates
from loanscope.schema import CLIENT, LABEL, REQUEST


def latest_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return each client's latest submitted request and request count, breaking ties by highest request ID."""
    latest = F.max(struct("submitted_at", REQUEST, "proba", "decision")).alias("latest")
    clients_df = (
        decisions_df.filter(f"{CLIENT} IS NOT NULL")
        .groupBy(CLIENT)
        .agg(latest, expr("count(*) AS n_requests"))
    )
    latest_columns = (
        f"latest.{name}" for name in (REQUEST, "submitted_at", "proba", "decision")
    )
    return clients_df.select(CLIENT, *latest_columns, "n_requests")


def daily_counts(decisions_df: DataFrame) -> DataFrame:
    """Count requests, late arrivals, invalid inputs and decisions per UTC submission date. Requires ``is_valid``."""
    valid = col("is_valid")
    return decisions_df.groupBy(utc_date("submitted_at").alias("submitted_on")).agg(
        expr("count(*) AS n_requests"),
        count_if(utc_date("received_at") > utc_date("submitted_at")).alias("n_late"),
        count_if(~valid).alias("n_invalid"),
        count_if(valid & is_refused()).alias("n_refused"),
        count_if(valid & ~is_refused()).alias("n_approved"),
        count_if(valid & needs_review()).alias("n_review"),
        avg(when(valid, col("proba"))).alias("mean_proba"),
    )


def realised_costs(decisions_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the confusion matrix category and cost of each decision with a known outcome.

    Decisions and outcome reports are unioned and aggregated by request instead of joined. The state is one small row
    per request, either side may arrive first, and duplicates do not affect the result.
    """
    events_df = decisions_df.select(
        REQUEST, is_refused().alias("is_refused")
    ).unionByName(outcomes_df.filter(f"{LABEL} IS NOT NULL"), allowMissingColumns=True)
    matched_df = events_df.groupBy(REQUEST).agg(
        F.max("is_refused").alias("is_refused"), *latest_report_aggregates()
    )
    defaulted = col(LABEL) == 1
    refused = col("is_refused")
    result_type = (
        when(refused & defaulted, "tp")
        .when(refused, "fp")
        .when(defaulted, "fn")
        .otherwise("tn")
    )
    cost = (
        when(result_type == "fn", MONETARY_COSTS.fn)
        .when(result_type == "fp", MONETARY_COSTS.fp)
        .otherwise(0)
    )
    return matched_df.dropna(subset=["is_refused", LABEL]).select(
        REQUEST,
        when(refused, REFUSE).otherwise(APPROVE).alias("decision"),
        LABEL,
        result_type.alias("result_type"),
        cost.cast("bigint").alias("cost"),
    )


def decision_flips(decisions_df: DataFrame) -> DataFrame:
    """Find each client, analyst and UTC date where an approval followed a refusal. New rows never retract an alert."""
    request = struct("submitted_at", REQUEST, "proba")
    daily_df = (
        decisions_df.dropna(subset=[CLIENT, "usuario"])
        .groupBy(CLIENT, "usuario", utc_date("submitted_at").alias("submitted_on"))
        .agg(
            expr("count(*) AS n_requests"),
            F.min(when(is_refused(), request)).alias("first_refusal"),
            F.max(when(~is_refused(), request)).alias("last_approval"),
        )
    )
    return daily_df.filter("last_approval > first_refusal").selectExpr(
        *(CLIENT, "usuario", "submitted_on", "n_requests"),
        f"first_refusal.{REQUEST} AS refused_request_id",
        "first_refusal.proba AS refused_proba",
        f"last_approval.{REQUEST} AS approved_request_id",
        "last_approval.proba AS approved_proba",
    )

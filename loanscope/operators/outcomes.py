"""What became of the loans: settling late, repeated and conflicting reports, and labelling requests with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from loanscope.schema import CLIENT, INPUTS, LABEL, REQUEST
from loanscope.sources.keyed_table import KeyedTable

OUTCOME_COLUMNS = ("reported_at", LABEL, "was_corrected")


def latest_report_aggregates() -> list[Column]:
    """The aggregates ``reported_at`` and label of the latest labelled report; on a tie a default wins."""
    # One integer orders the reports, which keeps the aggregation a hash aggregation with a fixed-size state.
    latest = f"max(2 * unix_micros(reported_at) + {LABEL})"
    return [
        expr(f"timestamp_micros(shiftright({latest}, 1)) AS reported_at"),
        expr(f"int({latest} & 1) AS {LABEL}"),
    ]


def resolve_outcomes(reports: DataFrame) -> DataFrame:
    """One row per request with a labelled report: the winning one, and ``was_corrected`` if reports disagree."""
    return _aggregate_reports(
        reports.filter(f"{LABEL} IS NOT NULL").withColumn("was_corrected", lit(False))
    )


def with_outcomes(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the label to distinct requests, null without an outcome. Both sides of the join have unique keys."""
    return requests.join(
        resolve_outcomes(reports).select(REQUEST, LABEL), REQUEST, "left"
    )


def merge_reports(
    labelled: KeyedTable, requests: DataFrame, reports: DataFrame
) -> None:
    """Bring a table of labelled requests up to date with more ``reports``, writing only the rows that change.

    A stored row competes as one more report, so an older report that arrives late replaces no label.
    """
    outcomes = resolve_outcomes(reports)
    if labelled.exists():
        stored = (
            labelled.read()
            .select(REQUEST, *OUTCOME_COLUMNS)
            .join(outcomes, REQUEST, "left_semi")
        )
        outcomes = _aggregate_reports(outcomes.unionByName(stored)).join(
            stored, [REQUEST, *OUTCOME_COLUMNS], "left_anti"
        )
    labelled.upsert(
        requests.join(outcomes, REQUEST).select(
            REQUEST, CLIENT, "submitted_at", *OUTCOME_COLUMNS, *INPUTS
        )
    )


def _aggregate_reports(reports: DataFrame) -> DataFrame:
    disagree = expr(
        f"bool_or(was_corrected) OR min({LABEL}) != max({LABEL}) AS was_corrected"
    )
    return reports.groupBy(REQUEST).agg(*latest_report_aggregates(), disagree)

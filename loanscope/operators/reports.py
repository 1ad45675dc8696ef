"""Helpers for small aggregated reports with one row per model, segment or policy. Not for applicant-level data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number
from pyspark.sql.types import StructType

from loanscope.sources.tables import small_table


def report_total(column: str) -> Column:
    """Return the sum of a column over all rows of the report."""
    return F.sum(column).over(Window.partitionBy())


def report_rank(*order_by: Column | str) -> Column:
    """Return the one-based row number over the whole report, sorted by ``order_by``."""
    return row_number().over(Window.orderBy(*order_by))


def sum_with_empty_groups(
    counts_df: DataFrame, keys: Sequence[str], groups: Iterable[Sequence]
) -> DataFrame:
    """Sum ``counts_df`` by ``keys``, adding a row of zeros for any of ``groups`` missing from the input."""
    groups_df = small_table(
        counts_df.sparkSession,
        groups,
        StructType([counts_df.schema[key] for key in keys]),
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in counts_df.columns
        if name not in keys
    )
    return (
        counts_df.unionByName(groups_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )

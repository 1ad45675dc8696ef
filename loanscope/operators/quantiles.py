"""Exact percentiles by iterative histogram refinement, without sorting the data or collecting it on one node.

Values are counted in log-scale histogram cells. The counts identify the cell containing a target rank, and each later
pass refines only that cell until it holds one distinct value. Millions of rows take two passes; trillions take four.
Every pass is a plain aggregation with a small result, and even a heavily skewed value reduces to a single count.

The functions take a *value table*: rows of ``series`` (such as a column name, month or fold), ``value`` and ``weight``
(the row's frequency). Null values are ignored, and series with no non-null values are omitted from the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from loanscope.sources.tables import collect_small, small_table

CELLS_PER_DOUBLING = 64
CELLS_PER_PASS = 500_000


def unpivot_values(
    df: DataFrame, series: Sequence[str] | Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot columns or named SQL expressions into a value table, keeping ``id_cols``."""
    expressions = (
        series if isinstance(series, Mapping) else {name: name for name in series}
    )
    wide_df = df.selectExpr(
        *id_cols, *(f"double({sql}) AS `{name}`" for name, sql in expressions.items())
    )
    return wide_df.unpivot(
        list(id_cols), list(expressions), "series", "value"
    ).selectExpr("*", "1L AS weight")


@dataclass(frozen=True)
class Cells:
    """A histogram of disjoint value ranges in ascending order, with a count for each."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts.sum())

    def locate(self, rank: int) -> _RankSearch:
        """Find the cell containing the value at the zero-based ``rank``."""
        cum_counts = np.cumsum(self.counts)
        idx = int(np.searchsorted(cum_counts, rank, side="right"))
        count = int(self.counts[idx])
        return _RankSearch(
            float(self.lows[idx]),
            float(self.highs[idx]),
            count,
            rank - int(cum_counts[idx]) + count,
        )


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target value is at ``position`` among the ``count`` values from ``low`` to ``high``."""

    low: float
    high: float
    count: int
    position: int


def logarithmic_cell(cells_per_doubling: int) -> Column:
    """Return a log-scale cell index that is monotonically non-decreasing in ``value``."""
    # The offset keeps the logarithm positive even for the smallest double, so multiplying by the sign preserves order.
    return expr(
        f"int(if(value = 0, 0, signum(value) * (log2(abs(value)) + 1100) * {cells_per_doubling}))"
    )


def refined_cell(n_ranges: int) -> Column:
    """Split ``low`` to ``high`` into equal-width cells, or one cell per distinct value if ``size`` is small enough.

    The per-pass cell budget is divided evenly among the ``n_ranges`` ranges being refined.
    """
    n_cells = max(CELLS_PER_PASS // n_ranges, 2)
    return expr(
        f"if(size <= {n_cells}, value, floor((value - low) / (high - low) * {n_cells}))"
    )


def value_cells(values_df: DataFrame) -> dict[Hashable, Cells]:
    """Build a histogram per series in one pass, with cells about 1% wide. The result is independent of row order."""
    return _count_cells(
        values_df.where("value IS NOT NULL"),
        "series",
        logarithmic_cell(CELLS_PER_DOUBLING),
    )


def order_statistics(
    values_df: DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    cells: Mapping[Hashable, Cells] | None = None,
) -> dict[Hashable, list[float]]:
    """Return each series' values at the zero-based ranks ``get_ranks(n)``, where ``n`` is its value count.

    Pass ``cells`` to reuse precomputed histograms; only the series it contains are then searched.
    """
    cells = value_cells(values_df) if cells is None else cells
    searches = {
        series: [hist.locate(rank) for rank in get_ranks(hist.total)]
        for series, hist in cells.items()
    }
    while ranges := {
        (name, s.low, s.high, s.count)
        for name in searches
        for s in searches[name]
        if s.low < s.high
    }:
        refined = _refine_ranges(values_df, list(ranges))
        for series, targets in searches.items():
            searches[series] = [
                refined[series, s.low].locate(s.position) if s.low < s.high else s
                for s in targets
            ]
    return {
        series: [search.low for search in targets]
        for series, targets in searches.items()
    }


def percentiles(
    values_df: DataFrame,
    fractions: Sequence[float],
    cells: Mapping[Hashable, Cells] | None = None,
) -> dict[Hashable, list[float]]:
    """Return each series' percentiles, linearly interpolated at rank ``fraction * (n - 1)``."""
    cells = value_cells(values_df) if cells is None else cells

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn(fraction * (n - 1))
            for fraction in fractions
            for round_fn in (math.floor, math.ceil)
        ]

    return {
        series: [
            _interpolate(lower, upper, fraction * (cells[series].total - 1) % 1)
            for fraction, lower, upper in zip(
                fractions, bounds[::2], bounds[1::2], strict=True
            )
        ]
        for series, bounds in order_statistics(
            values_df, get_bounding_ranks, cells
        ).items()
    }


def medians(
    values_df: DataFrame, cells: Mapping[Hashable, Cells] | None = None
) -> dict[Hashable, float]:
    """Return each series' median, averaging the two middle values when the count is even."""
    return {
        series: quantiles[0]
        for series, quantiles in percentiles(values_df, [0.5], cells).items()
    }


def decile_cuts(values_df: DataFrame) -> dict[Hashable, list[float]]:
    """Return each series' nine decile cut points, where cut k is the value at one-based rank ceil(k * n / 10)."""
    return order_statistics(
        values_df, lambda n: [(k * n + 9) // 10 - 1 for k in range(1, 10)]
    )


def _interpolate(lower: float, upper: float, weight: float) -> float:
    return (lower + upper) / 2 if weight == 0.5 else lower + (upper - lower) * weight


def _refine_ranges(
    values_df: DataFrame, ranges: list[tuple]
) -> dict[tuple[Hashable, float], Cells]:
    """Split each (series, low, high, count) range into finer cells, or into distinct values if its count is small."""
    schema = f"range_id int, series {dict(values_df.dtypes)['series']}, low double, high double, size bigint"
    ranges_df = small_table(
        values_df.sparkSession,
        [(i, *value_range) for i, value_range in enumerate(ranges)],
        schema,
    )
    in_range_df = values_df.join(broadcast(ranges_df), "series").where(
        "value >= low AND value <= high"
    )
    cells_by_range = _count_cells(in_range_df, "range_id", refined_cell(len(ranges)))
    return {ranges[i][:2]: cells for i, cells in cells_by_range.items()}


def _count_cells(values_df: DataFrame, key: str, cell: Column) -> dict[Hashable, Cells]:
    counts_df = values_df.groupBy(key, cell.alias("cell")).agg(
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        expr("sum(weight) AS n"),
    )
    counts_pdf = collect_small(counts_df.drop("cell")).to_pandas().sort_values("lowest")
    return {
        name: Cells(
            group["lowest"].to_numpy(),
            group["highest"].to_numpy(),
            group["n"].to_numpy(),
        )
        for name, group in counts_pdf.groupby(key)
    }

"""Training samples and the statistics computed for each one before tree training.

A *sample* is a fold's training split or the full training set. Each sample's median income, imputation values and
bins are computed from its own rows only, but all samples share the same few passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from loanscope.functions.features import FeaturePreprocessor
from loanscope.operators.preparation import summarise_subsets
from loanscope.operators.quantiles import Cells, medians, value_cells
from loanscope.schema import CLIENT, LABEL
from loanscope.session import task_slots

MAX_BINS = 256

# With more expressions per scan, Spark's generated code may be too large to compile.
_FEATURES_PER_SCAN = 8


@dataclass(frozen=True)
class Sample:
    """The rows matching the SQL predicate ``where``, and a factory that builds their preprocessor from a median income.

    If the preprocessor has no imputation values, the medians of these rows are used.
    """

    where: str = "true"
    prepare: Callable[[float | None], FeaturePreprocessor] = FeaturePreprocessor


@dataclass(frozen=True, eq=False)
class ProfiledSample:
    """A sample with its fitted preprocessor and class counts. ``cuts`` holds each feature's bin boundaries."""

    where: str
    preparation: FeaturePreprocessor
    cuts: list[np.ndarray]
    n_payers: int
    n_defaulters: int

    @property
    def n_rows(self) -> int:
        return self.n_payers + self.n_defaulters

    @property
    def bin_counts(self) -> np.ndarray:
        return np.array([len(cuts) + 1 for cuts in self.cuts])


def profile_samples(
    df: DataFrame, samples: Sequence[Sample], max_bins: int = MAX_BINS
) -> list[ProfiledSample]:
    """Compute each sample's class counts and bin boundaries, and fit its preprocessor."""
    if not 2 <= max_bins <= 256:
        raise ValueError("max_bins must be from 2 to 256")
    summaries = summarise_subsets(df, [expr(sample.where) for sample in samples])
    partial_profiles = []
    for sample, summary in zip(samples, summaries, strict=True):
        if not summary.n_rows:
            raise ValueError(f"there are no rows to fit on where {sample.where}")
        n_payers = summary.n_rows - summary.n_defaulters
        preprocessor = sample.prepare(summary.median_income)
        partial_profiles.append(
            ProfiledSample(
                sample.where, preprocessor, [], n_payers, summary.n_defaulters
            )
        )

    unique_features = dict.fromkeys(
        feature
        for sample in partial_profiles
        for feature in _feature_expressions(sample)
    )
    series_by_feature = {
        feature: series
        for series, feature in enumerate(sorted(unique_features, key=itemgetter(0)))
    }
    values_df = _feature_values(df, series_by_feature)
    cells = value_cells(values_df)
    series_medians = medians(values_df, cells)

    def finalize_profile(sample: ProfiledSample) -> ProfiledSample:
        series_ids = [
            series_by_feature[feature] for feature in _feature_expressions(sample)
        ]
        fill_values = sample.preparation.fill_values or tuple(
            series_medians.get(series) for series in series_ids
        )
        preprocessor = replace(sample.preparation, fill_values=fill_values)
        cuts = [
            bin_cuts(cells[series], max_bins) if series in cells else np.empty(0)
            for series in series_ids
        ]
        return replace(sample, preparation=preprocessor, cuts=cuts)

    return [finalize_profile(sample) for sample in partial_profiles]


def feature_rows(df: DataFrame, samples: Sequence[ProfiledSample]) -> DataFrame:
    """Return the union of all samples, with columns for the ``sample`` index, client id, label and ``features``."""
    sample_dfs = (
        df.filter(sample.where).select(
            lit(sample_idx), CLIENT, LABEL, sample.preparation.vector()
        )
        for sample_idx, sample in enumerate(samples)
    )
    return _union_parts(df, sample_dfs).toDF("sample", CLIENT, LABEL, "features")


def _feature_expressions(sample: ProfiledSample) -> list[tuple[str, str]]:
    """Return a (predicate, SQL expression) pair per feature. Samples with the same pair share its statistics."""
    return [(sample.where, sql) for sql in sample.preparation.feature_sql().values()]


def _feature_values(
    df: DataFrame, series_by_feature: Mapping[tuple[str, str], int]
) -> DataFrame:
    """Unpivot features into (series, value, weight) rows. Features sharing a predicate need consecutive series ids."""
    batch_dfs = []
    for where, group in groupby(series_by_feature, key=itemgetter(0)):
        while batch := list(islice(group, _FEATURES_PER_SCAN)):
            values = ", ".join(f"double({sql})" for _, sql in batch)
            batch_dfs.append(
                df.filter(where).selectExpr(
                    f"{series_by_feature[batch[0]]} AS first", f"array({values}) AS own"
                )
            )
    exploded_df = _union_parts(df, batch_dfs).selectExpr(
        "first", "posexplode(own) AS (place, value)"
    )
    return exploded_df.selectExpr("first + place AS series", "value", "1L AS weight")


def _union_parts(source_df: DataFrame, dfs: Iterable[DataFrame]) -> DataFrame:
    # Every task deserializes the entire union plan, so the task count must not also grow with the number of samples.
    n_tasks = max(source_df.rdd.getNumPartitions(), task_slots(source_df.sparkSession))
    return reduce(DataFrame.union, dfs).coalesce(n_tasks)


def bin_cuts(cells: Cells, max_bins: int) -> np.ndarray:
    """Merge a feature's cells into roughly equal-frequency bins and return the midpoints between adjacent bins."""
    cut_indices = np.arange(len(cells.counts) - 1)
    if len(cells.counts) > max_bins:
        # Cap the counts so that a very frequent value uses only one bin, leaving more bins for the other values.
        cum_counts = np.cumsum(np.minimum(cells.counts, cells.total / max_bins))
        cut_indices = np.intersect1d(
            cut_indices,
            np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, max_bins) / max_bins
            ),
        )
    lower = cells.highs[cut_indices]
    upper = cells.lows[cut_indices + 1]
    return np.maximum((lower + upper) / 2, np.nextafter(lower, np.inf))

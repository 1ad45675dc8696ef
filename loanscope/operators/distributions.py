"""Distributions of numeric columns: profiles, histograms, box plots and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, sqrt

from loanscope.functions.arithmetic import percent, safe_divide
from loanscope.operators.quantiles import percentiles, unpivot_values
from loanscope.operators.reports import sum_with_empty_groups
from loanscope.sources.tables import small_table

PROFILE_PERCENTILES = (1, 25, 50, 75, 99)
WHISKER_IQR_MULTIPLIER = 1.5

_KERNEL_RADIUS = 9
_CELLS_PER_BANDWIDTH = 64
_QUANTILE_SKETCH_SIZE = 10_000
_DISTINCT_SKETCH_BITS = 15
_SKETCH_GROUPS = 512


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a value table with the count of each distinct value per column, including null."""
    return (
        unpivot_values(df, columns)
        .groupBy("series", "value")
        .agg(expr("sum(weight) AS weight"))
    )


def column_profile(
    frequency_df: DataFrame, units: Mapping[str, str | None]
) -> DataFrame:
    """Compute null and distinct counts, moments and exact percentiles of the ``units`` columns from frequencies."""
    spark = frequency_df.sparkSession
    pct_cols = [f"p{pct:02d}" for pct in PROFILE_PERCENTILES]
    quantiles = percentiles(frequency_df, [pct / 100 for pct in PROFILE_PERCENTILES])
    lookup_df = small_table(
        spark,
        [
            (column, unit, *quantiles.get(column, [None] * len(pct_cols)))
            for column, unit in units.items()
        ],
        "series string, unit string, "
        + ", ".join(f"{name} double" for name in pct_cols),
    )
    values_df = frequency_df.join(broadcast(lookup_df), "series").unionByName(
        lookup_df, allowMissingColumns=True
    )
    # Centre the sums of squares on the median for numerical stability: it is within one standard deviation of the mean.
    stats_df = values_df.groupBy(*lookup_df.columns).agg(
        expr("sum(if(value IS NULL, 0, weight)) AS n_values"),
        expr("coalesce(sum(if(value IS NULL, weight, 0)), 0) AS n_null"),
        expr("count(value) AS n_distinct"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr("sum(weight * (value - p50)) AS offsets"),
        expr("sum(weight * (value - p50) * (value - p50)) AS squares"),
    )
    return stats_df.select(
        col("series").alias("column_name"),
        "unit",
        "n_values",
        "n_null",
        percent("n_null", "n_values + n_null").alias("null_pct"),
        "n_distinct",
        expr("p50 + try_divide(offsets, n_values) AS mean"),
        sqrt(
            safe_divide(
                "squares - try_divide(offsets * offsets, n_values)", "n_values - 1"
            )
        ).alias("std"),
        "minimum",
        *pct_cols,
        "maximum",
        safe_divide("maximum", "p99").alias("max_over_p99"),
    )


def sketched_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles (KLL, rank error about 0.03%) and distinct counts (HLL, standard error 0.6%) in one pass.

    Sketches are merged in two stages so that no single task has to merge them all.
    """
    sketches_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count({name}) AS n,
            kll_sketch_agg_double(double({name}), {_QUANTILE_SKETCH_SIZE}) AS quantiles,
            hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_DISTINCT_SKETCH_BITS}) AS distincts)"""
        for name in columns
    )
    partial_df = df.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        expr(f"array({sketches_sql}) AS sketches")
    )
    all_columns_df = small_table(
        df.sparkSession, [(name, 0) for name in columns], "column_name string, n bigint"
    )
    merged_df = (
        partial_df.selectExpr("inline(sketches)")
        .unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_values"),
            expr(
                f"kll_merge_agg_double(quantiles, {_QUANTILE_SKETCH_SIZE}) AS quantiles"
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(distincts, true)) AS distinct_estimate"
            ),
        )
    )
    estimates_sql = ", ".join(
        f"{pct}, if(n_values > 0, kll_sketch_get_quantile_double(quantiles, {pct / 100}D), NULL)"
        for pct in PROFILE_PERCENTILES
    )
    unpivoted_df = merged_df.selectExpr(
        "*", f"stack({len(PROFILE_PERCENTILES)}, {estimates_sql}) AS (pct, estimate)"
    )
    return unpivoted_df.select(
        "column_name", "pct", "n_values", "estimate", "distinct_estimate"
    )


def histograms(values_df: DataFrame, n_bins: int = 40) -> DataFrame:
    """Build an equal-width histogram per series of a value table, keeping empty bins. The last bin is right-closed."""
    values_df = values_df.filter("value IS NOT NULL")
    min_max_rows = (
        values_df.groupBy("series").agg(F.min("value"), F.max("value")).collect()
    )
    ranges = [
        (name, lo, hi) if lo < hi else (name, lo - 0.5, hi + 0.5)
        for name, lo, hi in min_max_rows
    ]
    ranges_df = broadcast(
        small_table(
            values_df.sparkSession, ranges, "series string, lo double, hi double"
        )
    )
    bin_col = expr(
        f"int(least({n_bins - 1}, floor(try_divide((value - lo) * {n_bins}, hi - lo)))) AS bin"
    )
    df = (
        values_df.join(ranges_df, "series")
        .groupBy("series", "lo", "hi", bin_col)
        .agg(expr("sum(weight) AS n_rows"))
    )
    all_bins = [
        (*series_range, bin_index)
        for series_range in ranges
        for bin_index in range(n_bins)
    ]
    return sum_with_empty_groups(
        df, ["series", "lo", "hi", "bin"], all_bins
    ).selectExpr(
        "series AS column_name",
        "bin",
        f"lo + bin * (hi - lo) / {n_bins} AS lower_edge",
        f"lo + (bin + 1) * (hi - lo) / {n_bins} AS upper_edge",
        "n_rows",
    )


def box_plots(values_df: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and low and high outlier counts for each series of a value table."""
    quartiles_df = small_table(
        values_df.sparkSession,
        [
            (
                name,
                q1,
                q2,
                q3,
                q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1),
                q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1),
            )
            for name, (q1, q2, q3) in percentiles(values_df, [0.25, 0.5, 0.75]).items()
        ],
        "series string, q1 double, q2 double, q3 double, low_fence double, high_fence double",
    )
    return (
        values_df.join(broadcast(quartiles_df), "series")
        .groupBy(col("series").alias("column_name"), "q1", "q2", "q3")
        .agg(
            expr("least(q1, min(if(value >= low_fence, value, NULL))) AS whisker_low"),
            expr(
                "greatest(q3, max(if(value <= high_fence, value, NULL))) AS whisker_high"
            ),
            expr("sum(if(value < low_fence, weight, 0)) AS n_below"),
            expr("sum(if(value > high_fence, weight, 0)) AS n_above"),
        )
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth on a uniform grid for each non-constant column.

    Values are pre-aggregated into cells of 1/64 bandwidth, and the kernel is truncated at nine bandwidths.
    The combined error is within 0.3% of the exact peak density, and the cost per row is independent of the grid size.
    """
    column_stats = df.selectExpr(
        *(
            f"struct(count({c}), double(min({c})), double(max({c})), stddev_samp({c}))"
            for c in columns
        )
    ).first()
    grids = [
        (column, n, low, high - low, std * n**-0.2)
        for column, (n, low, high, std) in zip(columns, column_stats, strict=True)
        if n and low < high
    ]
    grids_df = small_table(
        df.sparkSession,
        grids,
        "series string, n bigint, low double, span double, bandwidth double",
    )
    max_index = n_points - 1
    grid_value = f"low + point * span / {max_index}"

    cells_df = (
        unpivot_values(df, columns)
        .filter("value IS NOT NULL")
        .join(broadcast(grids_df), "series")
        .groupBy(
            *grids_df.columns,
            expr(f"floor((value - low) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(expr("avg(value) AS centre"), expr("count(*) AS size"))
    )
    first_point = f"int(greatest(0, floor((centre - {_KERNEL_RADIUS} * bandwidth - low) / span * {max_index})))"
    last_point = f"int(least({max_index}, ceil((centre + {_KERNEL_RADIUS} * bandwidth - low) / span * {max_index})))"
    contributions_df = cells_df.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point"
    ).selectExpr(
        *grids_df.columns,
        "point",
        f"size * exp(-0.5 * pow(({grid_value} - centre) / bandwidth, 2)) AS mass",
    )
    all_points = [(*grid, point) for grid in grids for point in range(n_points)]
    return sum_with_empty_groups(
        contributions_df, [*grids_df.columns, "point"], all_points
    ).selectExpr(
        "series AS column_name",
        "point",
        f"{grid_value} AS grid_value",
        "bandwidth",
        f"mass / (n * bandwidth * {math.sqrt(2 * math.pi)}D) AS density",
    )

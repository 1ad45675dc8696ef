"""Running sums and top-n selection over groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from loanscope.operators.quantiles import order_statistics, unpivot_values
from loanscope.session import checkpoint, task_slots
from loanscope.sources.tables import collect_small

RANGE_ID = "range_id"
RANGES_PER_PARTITION = 8
MAX_RANGES = 50_000

_SAMPLES_PER_RANGE = 24


def range_bounds(df: DataFrame, column: str) -> list[float]:
    """Return bounds that split ``column`` into ranges of similar size, several per shuffle partition.

    As in a range partitioner, the bounds are estimated from a sample of bounded size.
    """
    n_ranges = min(RANGES_PER_PARTITION * _n_partitions(df), MAX_RANGES)
    values = df.selectExpr(f"double({column}) AS value").filter("value IS NOT NULL")
    fraction = min(n_ranges * _SAMPLES_PER_RANGE / max(values.count(), 1), 1.0)
    sample = sorted(collect_small(values.sample(fraction, seed=0))["value"].to_pylist())
    return sorted(set(sample[:: len(sample) // n_ranges + 1])) or [0.0]


def with_range_id(
    df: DataFrame, column: str, bounds: Sequence[float] | None = None
) -> DataFrame:
    """Add a ``range_id`` that is non-decreasing in ``column``, which must be non-null.

    The bounds are derived from the data, so ranges stay balanced for skewed distributions. They affect only
    partitioning, never results.
    """
    # Import lazily: Python workers also load this module, and Spark ML would add a second to each worker's startup.
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf, *(bounds or range_bounds(df, column)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol=RANGE_ID).transform(
        df
    )
    # A non-nullable join key needs no null filter, which lets both sides of a join reuse the same shuffle.
    return bucketed.withColumn(RANGE_ID, expr(f"coalesce(int({RANGE_ID}), 0)"))


def partition_by_range(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add ``range_id`` like ``with_range_id``, but for any ``order_by`` columns, so later columns can break ties.

    The result is checkpointed, because Spark would otherwise sample different bounds on each evaluation.
    """
    partitioned = df.repartitionByRange(
        min(2 * _n_partitions(df), MAX_RANGES), *order_by
    )
    return checkpoint(partitioned.withColumn(RANGE_ID, spark_partition_id()))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each of ``sum_columns``, add ``<column>_before`` (sum of the group's preceding rows) and ``<column>_total``.

    Rows are grouped by ``keys``, which must be non-null, and need a ``range_id`` that is non-decreasing in
    ``order_by``. To avoid a window over all of a group's rows, sums are computed within each range and then offset
    using a second window over the range totals.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy(RANGE_ID).rowsBetween(*preceding_frame)
    local_window = (
        Window.partitionBy(*keys, RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    offsets = (
        df.groupBy(*keys, RANGE_ID)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            *keys,
            RANGE_ID,
            *(
                zeroifnull(F.sum(column).over(offset_window)).alias(f"{column}_before")
                for column in sum_columns
            ),
            *(
                F.sum(column).over(group_window).alias(f"{column}_total")
                for column in sum_columns
            ),
        )
    )
    return df.join(offsets, [*keys, RANGE_ID]).withColumns(
        {
            f"{column}_before": col(f"{column}_before")
            + zeroifnull(F.sum(column).over(local_window))
            for column in sum_columns
        }
    )


def take_largest(df: DataFrame, n: int, column: str, tie_breaker: str) -> DataFrame:
    """Return the top ``n`` rows by ``column``, breaking ties by the lowest ``tie_breaker`` (unique and numeric).

    Unlike a sort with a limit, this keeps the rows distributed, so ``n`` may grow with the data.
    """
    cutoffs = (
        order_statistics(unpivot_values(df, [column]), lambda size: [max(size - n, 0)])
        if n > 0
        else {}
    )
    if not cutoffs:
        return df.filter(lit(False))
    cutoff = cutoffs[column][0]
    above = df.filter(col(column) > cutoff)
    tied = df.filter(col(column) == cutoff)
    n_above, n_tied = df.agg(
        count_if(col(column) > cutoff), count_if(col(column) == cutoff)
    ).first()
    if n_above + n_tied > n:
        bucketed = with_range_id(tied, tie_breaker).selectExpr("*", "1L AS tie")
        ranked = running_sums(bucketed, [column], [tie_breaker], ["tie"])
        tied = ranked.filter(col("tie_before") < n - n_above).select(*df.columns)
    return above.unionByName(tied)


def _n_partitions(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        task_slots(df.sparkSession),
    )

"""Scalable sampling and top-N. A plain ``orderBy().limit(n)`` would send n rows from every task to a single task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

FAN_IN = 16


def sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``hash_col``, which must be a uniform 64-bit hash."""
    oversample_fraction = (n + 8 * math.sqrt(n) + 32) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= oversample_fraction)
        .orderBy(hash_col)
        .limit(n)
    )


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows of a narrow DataFrame by tree reduction, merging up to ``FAN_IN`` results per task."""
    top_df = df.withColumn("heat", spark_partition_id())
    n_groups = df.rdd.getNumPartitions()
    while (n_groups := math.ceil(n_groups / FAN_IN)) > 1:
        rank = row_number().over(Window.partitionBy("heat").orderBy(*order_by))
        top_df = (
            top_df.withColumn("heat", col("heat") % n_groups)
            .withColumn("place", rank)
            .filter(f"place <= {n}")
        )
    return top_df.orderBy(*order_by).limit(n).select(*df.columns)

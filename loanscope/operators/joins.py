"""Hot key detection and a lookup join that handles data skew with salting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loanscope.session import checkpoint

MAX_BROADCAST_ROWS = 500_000
# Maximum rows per key in a single task. For smaller tables, the limit is 0.1% of the row count.
MAX_KEY_ROWS = 1_000_000
MAX_KEY_SHARE = 0.001


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that exceed the per-task row limit, with their salt bucket count as ``n_parts``."""
    row_limit = max(min(df.count() * MAX_KEY_SHARE, MAX_KEY_ROWS), 1)
    hot_keys_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(col("count") > row_limit)
    )
    return broadcast_if_small(
        hot_keys_df.select(key, ceil(col("count") / row_limit).alias("n_parts"))
    )


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count a narrow table, adding a broadcast hint if it has at most ``max_rows`` rows."""
    lookup_df = checkpoint(lookup_df)
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``df`` with a narrow ``lookup_df`` that has one row per ``key``.

    The lookup is counted and broadcast if it is small. Otherwise both sides are shuffled, and hot keys are salted
    with a hash of ``spread_by`` to distribute them across tasks. Only the lookup rows for hot keys are replicated.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), key)

    hot_df = find_hot_keys(df, key)
    n_salts = coalesce("n_parts", lit(1))
    salted_df = df.join(hot_df, key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_df, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt", "n_parts")

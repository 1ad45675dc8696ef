"""All-pairs set similarity in tiles of bounded size, without materializing the full list of pairs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from loanscope.llm.staging import join_totals

# Target number of shingles per side of a tile. Each set counts as at least SET_SHINGLES.
TILE_SHINGLES = 500_000
SET_SHINGLES = 500

_SHINGLES_PER_BATCH = 2048


def spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``a``-``b`` between groups that preserve the connected components of the similarity graph.

    Two sets are similar if their Jaccard similarity is at least ``threshold``. ``sets`` needs ``crowd`` (the blocking
    key), ``set_id``, ``group`` (the known component), ``n_shingles`` and ``shared`` (the shared shingles). Each set
    flagged ``is_apart`` is compared with every set with the same ``crowd``. A tile emits fewer edges than it has sets.
    """
    tile_fraction = greatest(size("shared"), lit(SET_SHINGLES)) / TILE_SHINGLES
    split_counts = sets.groupBy("crowd").agg(
        ceil(F.sum(when(col("is_apart"), tile_fraction))).alias("row"),
        ceil(F.sum(tile_fraction)).alias("column"),
    )
    sets_with_splits = join_totals(sets, split_counts, "crowd")

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
        salted = df.withColumn(salt_col, pmod(xxhash64("set_id"), col(salt_col)))
        replicated = salted.withColumn(
            replicate_col, expr(f"explode(sequence(0L, `{replicate_col}` - 1))")
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return replicated.toDF(*replicated.columns).groupBy("crowd", "row", "column")

    tiles = group_by_tile(sets_with_splits.filter("is_apart"), "row", "column").cogroup(
        group_by_tile(sets_with_splits, "column", "row")
    )
    return tiles.applyInArrow(
        lambda left, right: _compute_tile_links(left, right, threshold),
        "a long, b long",
    )


def _compute_tile_links(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    size_sums = np.add.outer(
        left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    )
    overlaps = _intersection_sizes(
        left["shared"].combine_chunks(), right["shared"].combine_chunks()
    )
    left_idx, right_idx = np.nonzero(
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )

    groups, node_ids = np.unique(
        np.concatenate([left["group"], right["group"]]), return_inverse=True
    )
    endpoints = (node_ids[left_idx], node_ids[len(left) + right_idx])
    labels = np.arange(len(groups))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        min_labels = np.minimum(labels[endpoints[0]], labels[endpoints[1]])
        for nodes in endpoints:
            np.minimum.at(labels, nodes, min_labels)
        labels = labels[labels]
    return pa.table({"a": groups, "b": groups[labels]}).filter(groups != groups[labels])


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shingles common to both sides."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    postings = [
        (
            pc.list_parent_indices(side).to_numpy(),
            pc.index_in(side.flatten(), common).fill_null(-1).to_numpy(),
        )
        for side in (left, right)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_BATCH):
        batch_size = min(_SHINGLES_PER_BATCH, len(common) - start)
        incidence = [
            np.zeros((len(side), batch_size), np.float32) for side in (left, right)
        ]
        for matrix, (set_idx, shingle_idx) in zip(incidence, postings, strict=True):
            in_batch = (shingle_idx >= start) & (shingle_idx < start + batch_size)
            matrix[set_idx[in_batch], shingle_idx[in_batch] - start] = 1
        overlaps += (incidence[0] @ incidence[1].T).astype(np.int64)
    return overlaps

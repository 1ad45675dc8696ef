"""A Gini decision tree that finds the exact best split between adjacent values without sorting any rows.

At each level, Spark aggregates class counts by node, feature and cell (a range of values). This gives the exact gain of
every split between cells. Gain is convex in the class counts, so the gain of a split inside a cell is bounded by that
of sending only the cell's defaulters, or only its payers, to the left. The few cells that could still contain the best
split are subdivided and recounted until none remain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from loanscope.functions.arithmetic import double_sql
from loanscope.operators.metrics import class_counts
from loanscope.operators.quantiles import refined_cell, logarithmic_cell
from loanscope.schema import FEATURES, LABEL
from loanscope.sources.tables import collect_small, small_table

GAIN_TOLERANCE = 1e-12
CELLS_PER_DOUBLING = 8


@dataclass
class _Node:
    """A tree node. The root has ID 1, and node i has children 2i and 2i + 1. Values <= ``last_left`` go left, to 2i."""

    defaulters: int
    payers: int
    feature: int | None = None
    last_left: float | None = None

    @property
    def n_rows(self) -> int:
        return self.defaulters + self.payers


def tree_rules(df: DataFrame, max_depth: int = 7, min_leaf_rows: int = 50) -> DataFrame:
    """Fit a tree on the label and ``features`` array columns of ``df`` and return one row per node.

    Ties in gain are broken by lowest feature index, then lowest threshold.
    """
    nodes = {1: _Node(**df.agg(*class_counts()).first().asDict())}
    for depth in range(max_depth):
        splittable_ids = [
            node_id
            for node_id, node in nodes.items()
            if _depth(node_id) == depth
            and node.defaulters
            and node.payers
            and node.n_rows >= 2 * min_leaf_rows
        ]
        if not splittable_ids:
            break
        assigned_df = df.selectExpr(LABEL, "features", f"{_leaf_sql(nodes)} AS node")
        for split in _best_splits(
            assigned_df.where(f"node IN ({', '.join(map(str, splittable_ids))})"),
            min_leaf_rows,
        ):
            node = nodes[split.node]
            node.feature, node.last_left = split.feature, split.high
            nodes[2 * split.node] = _Node(split.left_defaulters, split.left_payers)
            nodes[2 * split.node + 1] = _Node(
                node.defaulters - split.left_defaulters, node.payers - split.left_payers
            )

    minimums = _feature_minimums(df, nodes)
    rules = []
    for node_id, node in sorted(nodes.items()):
        feature = threshold = None
        if node.feature is not None:
            feature = FEATURES[node.feature]
            threshold = (node.last_left + minimums[2 * node_id + 1][node.feature]) / 2
        rules.append(
            (node_id, _depth(node_id), feature, threshold, node.n_rows, node.defaulters)
        )
    schema = "node_id int, depth int, feature string, cut double, n_rows bigint, n_defaulters bigint"
    return small_table(df.sparkSession, rules, schema).selectExpr(
        "*", "try_divide(n_defaulters, n_rows) AS proba"
    )


def _best_splits(assigned_df: DataFrame, min_leaf_rows: int) -> list[tuple]:
    """Return the cell immediately left of the best split for each node that has a valid split."""
    values_df = assigned_df.selectExpr(
        "node", LABEL, "posexplode(features) AS (feature, value)"
    )
    # Keep the composite join key within 64 bits so the broadcast join in _refine_cells uses Spark's fast path.
    cell = logarithmic_cell(CELLS_PER_DOUBLING)
    values_df = values_df.withColumns(
        {"feature": col("feature").cast("smallint"), "cell": cell.cast("smallint")}
    )
    cells = _with_gains(
        _count_classes(values_df.selectExpr("*", "0 AS part")), min_leaf_rows
    )
    while cells.is_doubtful.any():
        subcells = _refine_cells(values_df, cells[cells.is_doubtful])
        cells = _with_gains(
            pd.concat([cells.loc[~cells.is_doubtful, subcells.columns], subcells]),
            min_leaf_rows,
        )
    best_cells = cells[
        (cells.best > GAIN_TOLERANCE) & (cells.gain >= cells.best - GAIN_TOLERANCE)
    ]
    return list(best_cells.drop_duplicates("node").itertuples())


def _count_classes(values_df: DataFrame) -> pd.DataFrame:
    counts_df = values_df.groupBy("node", "feature", "cell", "part").agg(
        expr("min(value) AS low"), expr("max(value) AS high"), *class_counts()
    )
    return collect_small(counts_df.drop("part")).to_pandas()


def _refine_cells(values_df: DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    ranges_df = small_table(
        values_df.sparkSession,
        zip(
            cells.node,
            cells.feature,
            cells.cell,
            cells.low,
            cells.high,
            cells.defaulters + cells.payers,
            strict=True,
        ),
        "node int, feature smallint, cell smallint, low double, high double, size bigint",
    )
    in_range_df = values_df.join(
        broadcast(ranges_df), ["node", "feature", "cell"]
    ).where("value >= low AND value <= high")
    return _count_classes(
        in_range_df.withColumn("part", struct("low", refined_cell(len(cells))))
    )


def _with_gains(cells: pd.DataFrame, min_leaf_rows: int) -> pd.DataFrame:
    """Sort the cells and add the ``gain`` of splitting after each one and the ``best`` gain in its node.

    ``is_doubtful`` flags cells that may contain the best split and need refining.
    """
    cells = cells.sort_values(["node", "feature", "low"], ignore_index=True)
    grouped_counts = cells.groupby(["node", "feature"])[["defaulters", "payers"]]
    cell_counts = cells[["defaulters", "payers"]].to_numpy()
    left = grouped_counts.cumsum().to_numpy()
    total = grouped_counts.transform("sum").to_numpy()
    n_left = left.sum(axis=1)
    n_total = total.sum(axis=1)

    def compute_impurity(counts: np.ndarray) -> np.ndarray:
        return 2.0 * counts[:, 0] * counts[:, 1] / counts.sum(axis=1).clip(1) / n_total

    def compute_gain(left_counts: np.ndarray) -> np.ndarray:
        return (
            compute_impurity(total)
            - compute_impurity(left_counts)
            - compute_impurity(total - left_counts)
        )

    cells[["left_defaulters", "left_payers"]] = left
    cells["gain"] = np.where(
        np.minimum(n_left, n_total - n_left) >= min_leaf_rows,
        compute_gain(left),
        -np.inf,
    )
    cells["best"] = cells.groupby("node").gain.transform("max")

    upper_bound = np.max(
        [
            compute_gain(left - cell_counts * mask)
            for mask in ([0, 0], [0, 1], [1, 0], [1, 1])
        ],
        axis=0,
    )
    meets_leaf_size = (n_left > min_leaf_rows) & (
        n_total - n_left + cell_counts.sum(axis=1) > min_leaf_rows
    )
    cells["is_doubtful"] = (
        (cells.low < cells.high)
        & meets_leaf_size
        & (upper_bound >= cells.best - 2 * GAIN_TOLERANCE)
    )
    return cells


def _feature_minimums(df: DataFrame, nodes: dict[int, _Node]) -> dict[int, list[float]]:
    """Return the minimum value of each feature, keyed by node ID."""
    minimums_expr = expr(
        "array(" + ", ".join(f"min(features[{i}])" for i in range(len(FEATURES))) + ")"
    )
    minimums = dict(
        df.groupBy(expr(_leaf_sql(nodes)).alias("node")).agg(minimums_expr).collect()
    )
    for node_id in sorted(nodes, reverse=True):
        if nodes[node_id].feature is not None:
            minimums[node_id] = list(
                map(min, minimums[2 * node_id], minimums[2 * node_id + 1])
            )
    return minimums


def _leaf_sql(nodes: dict[int, _Node], node_id: int = 1) -> str:
    node = nodes[node_id]
    if node.feature is None:
        return f"int({node_id})"
    left_condition = f"features[{node.feature}] <= {double_sql(node.last_left)}"
    return f"if({left_condition}, {_leaf_sql(nodes, 2 * node_id)}, {_leaf_sql(nodes, 2 * node_id + 1)})"


def _depth(node_id: int) -> int:
    return node_id.bit_length() - 1

"""Export a single decision tree as human-readable rules that can be checked with any SQL engine."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from loanscope.models.risk_model import RiskModel
from loanscope.models.trees import LEAF
from loanscope.sources.tables import small_table


def leaf_rules(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return each leaf's ``rule`` (a SQL predicate on preprocessed, imputed features), row count and ``proba``."""
    tree = model.trees
    feature_names = model.feature_names

    def extract_rules(
        node: int, conditions: list[str]
    ) -> Iterator[tuple[str, int, float]]:
        if tree.feature[node] == LEAF:
            yield " AND ".join(conditions) or "true", round(tree.cover[node]), float(
                tree.value[node]
            )
        else:
            feature = feature_names[tree.feature[node]]
            threshold = float(tree.cut[node])
            yield from extract_rules(
                tree.yes[node], [*conditions, f"{feature} < {threshold!r}"]
            )
            yield from extract_rules(
                tree.no[node], [*conditions, f"{feature} >= {threshold!r}"]
            )

    (root,) = tree.roots
    return small_table(
        spark, extract_rules(root, []), "rule string, n_rows bigint, proba double"
    )

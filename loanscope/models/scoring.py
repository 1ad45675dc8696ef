"""Score raw inputs. Features and the link function are Spark expressions; only tree traversal runs in Python.

Models have thousands to millions of nodes, too many to put in a query plan as nested CASE expressions, so the trees are
broadcast instead and applied to Arrow batches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit, posexplode, when

from loanscope.functions.decisions import APPROVE, REFUSE, decision
from loanscope.functions.vectors import as_matrix, as_vectors
from loanscope.models.risk_model import LOGIT, RiskModel, check_broadcast_size
from loanscope.models.trees import Trees
from loanscope.operators.preparation import require_raw, with_stated_income
from loanscope.schema import INCOME, INPUTS, MODEL
from loanscope.session import checkpoint, ship_library


def margins(spark: SparkSession, models: Sequence[RiskModel]) -> Column:
    """Return an array column with one margin per model. All ``models`` must share the same preprocessor."""
    broadcast = _broadcast_models(spark, models)
    n_features = len(models[0].feature_names)

    @arrow_udf("array<double>")
    def tree_margins(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, n_features)
        zeros = np.zeros(len(vectors))
        return as_vectors(
            np.stack(
                [
                    model.margin(model.trees.add_leaf_values(matrix, zeros))
                    for model in broadcast.value
                ]
            )
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from re-evaluating it in filters.
    return tree_margins.asNondeterministic()(models[0].preparation.vector())


def probability(margin: Column, link: str) -> Column:
    return 1 / (1 + exp(-margin)) if link == LOGIT else margin


def decision_column(spark: SparkSession, model: RiskModel) -> Column:
    """Return a column with the model's decision for each row of raw inputs."""
    return when(
        probability(margins(spark, [model])[0], model.link) >= model.threshold, REFUSE
    ).otherwise(APPROVE)


def score(df: DataFrame, model: RiskModel, output_col: str = "proba") -> DataFrame:
    """Add the model's probability of default."""
    return require_raw(df).withColumn(
        output_col, probability(margins(df.sparkSession, [model])[0], model.link)
    )


def score_with_models(
    df: DataFrame, models: Iterable[RiskModel], kept: Sequence[str]
) -> DataFrame:
    """Score in one scan, returning the ``kept`` columns, ``modelo``, ``threshold`` and ``proba`` per row and model."""
    return score_incrementally(df, [list(models)], kept)


def score_incrementally(
    df: DataFrame, batches: Iterable[Sequence[RiskModel]], kept: Sequence[str]
) -> DataFrame:
    """Like ``score_with_models``, but takes ``batches`` that each hold the next trees of one or more models."""
    running_scores = RunningScores(df, kept)
    for parts in batches:
        running_scores.add(parts)
    return running_scores.scores()


class RunningScores:
    """Accumulates leaf values per row and model, holding only one batch of trees in memory at a time.

    Values are added tree by tree, so the scores are bitwise identical to those of the complete models.
    """

    def __init__(self, df: DataFrame, kept: Sequence[str]):
        self._kept = list(kept)
        self._rows = require_raw(df).select(*dict.fromkeys([*kept, *INPUTS]))
        self._headers: dict[str, RiskModel] = {}
        self._n_trees: Counter[str] = Counter()
        self._in_use: list[Broadcast] = []

    def add(self, parts: Sequence[RiskModel]) -> None:
        """Add the leaf values of the partial models in ``parts`` to the running sums, matching on model name."""
        if self._in_use:
            self._rows = checkpoint(self._rows)
            while self._in_use:
                self._in_use.pop().destroy()
        sum_exprs = {name: f"leaf_sums[{i}]" for i, name in enumerate(self._headers)}
        by_preprocessor, temp_cols = defaultdict(list), {}
        for part in parts:
            by_preprocessor[part.preparation].append(part)
            self._headers[part.name] = replace(part, trees=Trees.constant(0))
            self._n_trees[part.name] += len(part.trees)
        for group_id, group in enumerate(by_preprocessor.values()):
            temp_cols[f"leaf_sums_{group_id}"] = self._continued(
                group, [sum_exprs.get(part.name, "0D") for part in group]
            )
            sum_exprs |= {
                part.name: f"leaf_sums_{group_id}[{i}]" for i, part in enumerate(group)
            }
        ordered_sums = expr(
            f"array({', '.join(sum_exprs[name] for name in self._headers)})"
        )
        self._rows = (
            self._rows.withColumns(temp_cols)
            .withColumn("leaf_sums", ordered_sums)
            .drop(*temp_cols)
        )

    def scores(self) -> DataFrame:
        """Return the ``kept`` columns, ``modelo``, ``threshold`` and ``proba`` per input row and model."""

        def lookup_by_model(getter: Callable[[RiskModel], object]) -> Column:
            return lit([getter(model) for model in self._headers.values()])[
                col("place")
            ]

        log_odds = lookup_by_model(lambda model: model.base_margin) + col("leaf_sum")
        mean = col("leaf_sum") / lookup_by_model(
            lambda model: self._n_trees[model.name]
        )
        is_logit = lookup_by_model(lambda model: model.link == LOGIT)
        return self._rows.select(
            *self._kept, posexplode("leaf_sums").alias("place", "leaf_sum")
        ).select(
            *self._kept,
            lookup_by_model(lambda model: model.name).alias(MODEL),
            lookup_by_model(lambda model: model.threshold).alias("threshold"),
            when(is_logit, probability(log_odds, LOGIT)).otherwise(mean).alias("proba"),
        )

    def _continued(
        self, parts: Sequence[RiskModel], sum_exprs: Sequence[str]
    ) -> Column:
        broadcast = _broadcast_models(self._rows.sparkSession, parts)
        n_features = len(parts[0].feature_names)
        self._in_use.append(broadcast)

        @arrow_udf("array<double>")
        def leaf_sums(vectors: pa.Array, previous_sums: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors, n_features)
            initial_sums = as_matrix(previous_sums, len(broadcast.value))
            pairs = zip(broadcast.value, initial_sums, strict=True)
            return as_vectors(
                np.stack(
                    [part.trees.add_leaf_values(matrix, sums) for part, sums in pairs]
                )
            )

        return leaf_sums.asNondeterministic()(
            parts[0].preparation.vector(), expr(f"array({', '.join(sum_exprs)})")
        )


def decide_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``proba`` and ``decision`` to batch or streaming requests. An income of 0 is scored as missing."""
    cleaned_df = with_stated_income(requests.withColumn("raw_income", col(INCOME)))
    decisions_df = score(cleaned_df, model).withColumns(
        {INCOME: col("raw_income"), "decision": decision(model.threshold)}
    )
    return decisions_df.drop("raw_income")


def _broadcast_models(spark: SparkSession, models: Sequence[RiskModel]) -> Broadcast:
    check_broadcast_size(
        sum({id(model.trees.cut): len(model.trees.cut) for model in models}.values())
    )
    ship_library(spark)
    return spark.sparkContext.broadcast(list(models))

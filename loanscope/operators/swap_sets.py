"""Swap set analysis: requests on which a challenger and the production model disagree, and the cost impact."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, when

from loanscope.functions.arithmetic import percent
from loanscope.functions.decisions import APPROVE, MONETARY_COSTS, REFUSE
from loanscope.schema import LABEL
from loanscope.sources.tables import small_table

_SWAP_SET_KEYS = ["challenger", "production_decision", "challenger_decision"]


def swap_sets(decisions: DataFrame, challengers: Sequence[str]) -> DataFrame:
    """Return request counts, outcomes and cost change per challenger and decision pair, including empty pairs.

    ``decisions`` must have the label, ``production_decision``, and a ``challenger_decisions`` array in the same order
    as ``challengers``.
    """
    challenger_names = lit(list(challengers)).cast("array<string>")
    pairs = decisions.select(
        "*", posexplode("challenger_decisions").alias("place", "challenger_decision")
    )
    pairs = pairs.withColumns(
        {"challenger": challenger_names[col("place")], "is_request": lit(True)}
    )
    combinations = product(challengers, (APPROVE, REFUSE), (APPROVE, REFUSE))
    all_groups = small_table(
        decisions.sparkSession,
        combinations,
        ", ".join(f"{name} string" for name in _SWAP_SET_KEYS),
    )
    counts = pairs.unionByName(all_groups, allowMissingColumns=True).groupBy(
        *_SWAP_SET_KEYS
    )
    counts = counts.agg(
        count("is_request").alias("n_requests"),
        expr(f"count_if({LABEL} = 0) AS n_payers"),
        expr(f"count_if({LABEL} = 1) AS n_defaulters"),
    )

    production_cost, challenger_cost = (
        when(col(decision) == REFUSE, MONETARY_COSTS.fp * col("n_payers")).otherwise(
            MONETARY_COSTS.fn * col("n_defaulters")
        )
        for decision in _SWAP_SET_KEYS[1:]
    )
    return counts.select(
        *(*_SWAP_SET_KEYS, "n_requests"),
        percent("n_requests", "sum(n_requests) OVER (PARTITION BY challenger)").alias(
            "share_pct"
        ),
        *("n_payers", "n_defaulters"),
        percent("n_defaulters", "n_payers + n_defaulters").alias("default_pct"),
        (challenger_cost - production_cost).alias("cost_change"),
        F.sum(challenger_cost - production_cost)
        .over(Window.partitionBy("challenger"))
        .alias("total_cost_change"),
    )

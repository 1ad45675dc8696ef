"""Approximate feature interactions: how other features affect a feature's contribution at similar feature values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number

from loanscope.operators.running import partition_by_range, running_sums
from loanscope.schema import CLIENT, FEATURES

MAX_RUN_ROWS = 50
MIN_RUNS = 10
# Values that differ by no more than this count as constant.
MIN_SPREAD = 1e-9


def interaction_strengths(
    explained_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """For each of ``features``, compute the interaction ``strength`` and ``ranking`` of every ``partner`` feature.

    Rows are sorted by the feature's value and split into small buckets (runs). The strength is the absolute
    correlation between the feature's contribution and the partner's value, summed over the buckets.
    """
    exploded_df = _explode_features(explained_df, features).selectExpr(
        "*", "feature_value IS NULL AS is_missing", "1L AS n"
    )
    sort_cols = ["is_missing", "feature_value", CLIENT]
    indexed_df = running_sums(
        partition_by_range(exploded_df, "place", *sort_cols),
        ["place"],
        sort_cols,
        ["n"],
    )
    bucket_expr = f"n_before DIV greatest(1, least({MAX_RUN_ROWS}, n_total DIV {MIN_RUNS})) AS run"
    pairs_df = indexed_df.selectExpr(
        "place", bucket_expr, "contribution", "posexplode(features) AS (other, y)"
    )

    has_variance = (
        f"max(x) - min(x) > {MIN_SPREAD}D AND max(y) - min(y) > {MIN_SPREAD}D"
    )
    strengths_df = (
        pairs_df.filter("other != place")
        .withColumn("x", expr("if(y IS NULL, NULL, contribution)"))
        .groupBy("place", "other", "run")
        .agg(
            expr(
                f"if({has_variance}, abs(covar_pop(x, y)) / (stddev_pop(x) * stddev_pop(y)), 0) AS correlation"
            )
        )
        .groupBy("place", "other")
        .agg(F.sum("correlation").alias("strength"))
    )
    ranking = row_number().over(
        Window.partitionBy("place").orderBy(F.round("strength", 6).desc(), "other")
    )
    return strengths_df.select(
        _feature_name("place", "feature"),
        _feature_name("other", "partner"),
        "strength",
        ranking.alias("ranking"),
    )


def dependence_plot_points(
    explained_df: DataFrame, partners: dict[str, str]
) -> DataFrame:
    """Return the points of each feature's dependence plot, with the partner feature's value for colouring."""
    partner_indices = lit(
        [FEATURES.index(partners.get(name, name)) for name in FEATURES]
    )
    paired_df = _explode_features(explained_df, list(partners)).withColumn(
        "other", partner_indices[col("place")]
    )
    return paired_df.select(
        *(_feature_name("place", "feature"), CLIENT, "feature_value", "contribution"),
        *(_feature_name("other", "partner"), expr("features[other] AS partner_value")),
    )


def _explode_features(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_index = explode(
        lit([FEATURES.index(name) for name in features]).cast("array<int>")
    ).alias("place")
    return explained_df.select("*", feature_index).selectExpr(
        CLIENT,
        "place",
        "features",
        "features[place] AS feature_value",
        "contributions[place] AS contribution",
    )


def _feature_name(index_col: str, alias: str) -> Column:
    return lit(list(FEATURES))[col(index_col)].alias(alias)

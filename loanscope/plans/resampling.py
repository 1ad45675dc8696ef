"""Training set undersampling. The holdout set is never resampled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators.undersampling import edited_neighbours, near_miss
from loanscope.plans.inputs import train_points


def near_miss_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set: keep all defaulters and up to as many non-defaulters among their nearest neighbours."""
    return near_miss(train_points(spark, data_dir))


def edited_neighbours_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edited nearest neighbours (ENN, k=5): flag non-defaulters with a defaulting neighbour for removal."""
    return edited_neighbours(train_points(spark, data_dir))


def approx_edited_neighbours(
    spark: SparkSession, data_dir: str, slack: float = 1.0
) -> DataFrame:
    """Apply ENN with (1 + ``slack``)-approximate nearest neighbours to shuffle and compare fewer rows."""
    return edited_neighbours(train_points(spark, data_dir), slack=slack)

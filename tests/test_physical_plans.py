"""Check physical plans for performance problems that would go unnoticed on small datasets."""

import re

import pytest

from loanscope.cli import discover_jobs
from loanscope.operators import joins
from loanscope.operators.requests import input_changes
from tests.tables import create_input_df, make_request


def get_final_plan(spark, data_dir, job_name) -> str:
    result_df = discover_jobs()[job_name](spark, data_dir)
    result_df.collect()
    return (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", ["roc_auc", "average_precision", "fold_metrics"])
def test_scores_are_scanned_once_and_never_cross_joined(spark, small_dir, name):
    plan = get_final_plan(spark, small_dir, name)
    assert plan.count("FileScan") == 1 and "loan_id" not in plan
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["interaction_features", "winsorize_outliers", "scale_features"]
)
def test_applying_split_and_fitted_parameters_does_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_final_plan(spark, small_dir, name)


def test_score_filter_evaluates_udf_once_and_prunes_notes_column(spark, small_dir):
    plan = get_final_plan(spark, small_dir, "manual_review_queue")
    assert plan.count("ArrowEvalPython") == 1 and "observacao" not in plan


def test_hot_client_history_is_distributed_across_partitions(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    changes_df = discover_jobs()["input_change_history"](
        session, awkward_dir
    ).selectExpr("*", "spark_partition_id() AS task")
    partition_fractions = (
        changes_df.toPandas().query("cliente_id == 7").task.value_counts(normalize=True)
    )
    assert partition_fractions.max() < 0.35


def test_requests_with_same_client_and_timestamp_are_distributed_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    requests_df = create_input_df(
        session,
        "credit_requests",
        [make_request(i, idade=20 + i % 2) for i in range(4000)],
    )
    changes_pdf = (
        input_changes(requests_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(changes_pdf) == 3999
        and (changes_pdf.previous_request_id == changes_pdf.request_id - 1).all()
    )
    assert changes_pdf.task.value_counts(normalize=True).max() < 0.35


def test_hot_key_is_detected_by_row_count_despite_low_relative_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_KEY_ROWS", 10)
    df = spark.range(100_000).selectExpr("greatest(id, 34) AS key")
    assert joins.find_hot_keys(df, "key").collect() == [(34, 4)]

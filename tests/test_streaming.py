"""Test that streaming jobs match batch results regardless of arrival order, micro-batching and restarts."""

import os
import random
import time

import pytest

from loanscope.cli import discover_jobs
from loanscope.sources.keyed_table import KeyedTable
from loanscope.streaming import jobs as streams
from loanscope.streaming.sinks import Pace
from tests.comparing import assert_same_rows, run_statement
from tests.tables import read_rows, write_rows, write_tables

STREAMED_TABLES = ("credit_requests", "loan_outcomes")
N_FILES = 3


def write_stream_batch(source_dir, target_dir, file_index):
    """Write one of ``N_FILES`` files of shuffled rows to each streamed table, backdating its mtime by ``file_index`` years."""
    for table in STREAMED_TABLES:
        rows = read_rows(source_dir, table)
        random.Random(table).shuffle(rows)
        path = target_dir / f"{table}.parquet" / f"{file_index}.parquet"
        write_rows(source_dir, table, rows[file_index::N_FILES], path)
        modified_at = time.time() - file_index * 365 * 86_400
        os.utime(path, (modified_at, modified_at))


@pytest.fixture
def arriving(awkward_dir, tmp_path):
    write_tables(awkward_dir, tmp_path / "tables", **dict.fromkeys(STREAMED_TABLES))
    write_stream_batch(awkward_dir, tmp_path / "tables", 0)
    return tmp_path / "tables"


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_resumes_with_late_files_and_matches_batch_result(
    spark, awkward_dir, arriving, tmp_path, name
):
    discover_jobs()[name](spark, arriving, tmp_path / "output")
    for file_index in range(1, N_FILES):
        write_stream_batch(awkward_dir, arriving, file_index)
    result_df = discover_jobs()[name](
        spark, arriving, tmp_path / "output", Pace(max_files_per_batch=1)
    )
    assert_same_rows(result_df, run_statement(name, awkward_dir))


def test_batch_replay_is_idempotent_after_failure_before_commit(
    spark, awkward_dir, arriving, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost before the commit"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        streams.stream_daily_decisions(spark, arriving, tmp_path / "output")
    for file_index in range(1, N_FILES):
        write_stream_batch(awkward_dir, arriving, file_index)
    result_df = streams.stream_daily_decisions(spark, arriving, tmp_path / "output")
    assert_same_rows(result_df, run_statement("stream_daily_decisions", awkward_dir))


def test_invalid_requests_are_quarantined_once_with_their_reasons(
    spark, awkward_dir, tmp_path
):
    streams.stream_score_requests(spark, awkward_dir, tmp_path)
    quarantined_df = spark.read.parquet(str(tmp_path / "requests")).filter(
        "status = 'quarantined'"
    )
    reasons_df = quarantined_df.selectExpr("request.request_id", "inline(reasons)")
    assert_same_rows(reasons_df, run_statement("validate_requests", awkward_dir))

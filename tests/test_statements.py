"""Test that every job with a SQL equivalent matches the result of its reference query."""

import pytest

from loanscope.cli import discover_jobs
from loanscope.plans import sql
from tests.comparing import assert_same_rows, run_statement


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir), run_statement(name, awkward_dir)
    )

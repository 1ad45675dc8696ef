from loanscope.plans.monitoring import labelled_requests_merge
from tests.comparing import assert_same_rows, run_statement
from tests.tables import read_rows, write_tables


def test_merge_handles_out_of_order_and_duplicate_reports(spark, awkward_dir, tmp_path):
    reports = sorted(
        read_rows(awkward_dir, "loan_outcomes"),
        key=lambda row: row["reported_at"],
        reverse=True,
    )
    split_index = len(reports) // 3
    for batch_id, batch in enumerate(
        [
            reports[:split_index],
            reports[split_index::2],
            reports[split_index + 1 :: 2],
            reports,
        ]
    ):
        data_dir = write_tables(
            awkward_dir, tmp_path / str(batch_id), loan_outcomes=batch
        )
        labelled = labelled_requests_merge(spark, data_dir, tmp_path / "output")
    assert_same_rows(labelled, run_statement("labelled_requests_merge", awkward_dir))
    last_write_dir = max((tmp_path / "output" / "labelled_requests").iterdir())
    assert spark.read.parquet(str(last_write_dir)).count() == 0

import pandas as pd
import pytest
from loanscope.plans.ingestion import applicants_upsert, ingest_applicant_csv
from loanscope.sources.deliveries import (
    parse_deliveries,
    read_applicant_csv,
    read_delivery_lines,
)
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table
from tests.comparing import assert_same_rows, run_statement
from tests.tables import (
    CSV_EDGE_CASES,
    CSV_HEADER,
    create_input_df,
    read_rows,
    write_tables,
)


def test_parser_assigns_expected_status_to_edge_case_lines(spark):
    texts = [CSV_HEADER, *CSV_EDGE_CASES, "", " \r"]
    lines = [
        {"line_id": i, "file_name": "a.csv", "line_text": text}
        for i, text in enumerate(texts)
    ]
    parsed = parse_deliveries(create_input_df(spark, "applicant_lines", lines))
    assert {
        texts[row.line_id]: row.status for row in parsed.collect()
    } == CSV_EDGE_CASES


def test_ingestion_is_idempotent_and_quarantine_preserves_raw_text(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        n_lines = ingest_applicant_csv(spark, awkward_dir, tmp_path).count()
    folder = OutputFolder(spark, tmp_path)
    quarantine = folder.read_table("quarantine").collect()
    assert folder.read_table("accepted").count() + len(quarantine) == n_lines
    texts = {
        line["line_id"]: line["line_text"]
        for line in read_rows(awkward_dir, "applicant_lines")
    }
    assert all(
        row.line_text == texts[row.line_id] and row.status != "ok" for row in quarantine
    )


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    csv_lines = [
        CSV_HEADER,
        "",
        *(f"{i},0,40,,,0.3,0.4,5,1,0,0,0\r" for i in range(300)),
    ]
    files = dict.fromkeys(["a b.csv", "c.csv"], csv_lines)
    for name, texts in files.items():
        (tmp_path / name).write_bytes("\n".join(texts).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = read_delivery_lines(session, str(tmp_path))
    ordered = lines.orderBy("line_id").collect()
    assert [row.line_text for row in ordered] == [
        text for texts in files.values() for text in texts
    ]
    assert len({row.line_id for row in ordered}) == len(ordered)
    assert dict(parse_deliveries(lines).groupBy("status").count().collect()) == {
        "ok": 600
    }


def test_applicants_round_trip_through_csv(spark, awkward_dir, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    applicants = read_table(spark, awkward_dir, "applicants")
    folder.write_csv("applicants", applicants)
    assert_same_rows(
        read_applicant_csv(spark, folder.current("applicants").path), applicants
    )


def test_upsert_handles_late_and_duplicate_files(spark, awkward_dir, tmp_path):
    lines = read_rows(awkward_dir, "applicant_lines")
    older_batch = [line for line in lines if line["file_name"] == "broken.csv"]
    newer_batch = [line for line in lines if line["file_name"] != "broken.csv"]
    for batch_id, batch in enumerate([newer_batch, older_batch, older_batch]):
        data_dir = write_tables(
            awkward_dir, tmp_path / str(batch_id), applicant_lines=batch
        )
        merged = applicants_upsert(spark, data_dir, tmp_path / "output")
    assert_same_rows(merged, run_statement("applicants_upsert", awkward_dir))


def test_read_table_rejects_missing_required_columns(spark, small_dir, tmp_path):
    incomplete = read_table(spark, small_dir, "applicants").drop("idade", "dependentes")
    incomplete.write.parquet(f"{tmp_path}/applicants.parquet")
    with pytest.raises(ValueError, match="lacks required columns: idade, dependentes"):
        read_table(spark, tmp_path, "applicants")


def test_read_table_casts_pandas_types_to_declared_schema(spark, small_dir, tmp_path):
    reports = pd.read_parquet(f"{small_dir}/loan_outcomes.parquet")
    reports["reported_at"] = reports.reported_at.dt.tz_localize(None)
    reports.to_parquet(tmp_path / "loan_outcomes.parquet")
    converted, original = (
        read_table(spark, folder, "loan_outcomes") for folder in (tmp_path, small_dir)
    )
    assert converted.dtypes == original.dtypes
    assert_same_rows(converted, original)

"""Tests for loading history CSV files. All applicants and malformed lines are synthetic."""

import pytest

from loanscope.cli import main
from loanscope.plans.exploration import target_balance
from loanscope.plans.ingestion import load_history_files
from loanscope.schema import CLIENT, INPUTS, LABEL
from loanscope.sources.outputs import OutputFolder
from tests.tables import CSV_HEADER

COLUMNS = [LABEL, *INPUTS]


def make_csv_fields(age, income="1.0E-4"):
    return ["1", str(age), income, "0", "0.5", "0.1", "3", "1", "0", "0", "98"]


def test_assigns_sequential_ids_in_file_name_order_across_csv_dialects(spark, tmp_path):
    (input_dir := tmp_path / "files").mkdir()
    quoted_lines = [
        ",".join(f'"{field}"' for field in fields[::-1])
        for fields in ([*COLUMNS, "note"], [*make_csv_fields(1), "a, b"])
    ]
    (input_dir / "a b.csv").write_text(
        "\ufeff\r\n" + "\r\n\r\n".join(quoted_lines) + "\r\n", newline=""
    )
    rows = [
        COLUMNS,
        make_csv_fields(2, "NA"),
        make_csv_fields(3)[1:],
        make_csv_fields("four"),
        make_csv_fields(5, ""),
        *(make_csv_fields(age) for age in range(6, 400)),
    ]
    (input_dir / "a#.csv").write_text("\n".join(map(",".join, rows)))
    (input_dir / "empty.csv").write_text(",".join(COLUMNS))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    for _ in range(2):
        loaded = (
            load_history_files(session, input_dir, tmp_path / "tables")
            .orderBy(CLIENT)
            .collect()
        )
        assert [(row[CLIENT], row.idade) for row in loaded] == [
            (i, i) for i in range(1, 400) if i not in (3, 4)
        ]
    assert [row.renda_mensal for row in loaded[:3]] == [0.0001, None, None]
    quarantine = (
        OutputFolder(spark, tmp_path / "tables")
        .read_table("quarantine")
        .orderBy("line_id")
        .collect()
    )
    assert [(row.file_name[-6:], row.status, row.line_text) for row in quarantine] == [
        ("a#.csv", "field_count", ",".join(rows[2])),
        ("a#.csv", "bad_value", ",".join(rows[3])),
    ]
    assert (
        sum(row.n_rows for row in target_balance(spark, tmp_path / "tables").collect())
        == 397
    )


def test_incomplete_header_error_names_file_and_missing_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        ",".join(name for name in COLUMNS if name != "razao_divida")
    )
    with pytest.raises(ValueError, match="short.csv lacks the columns razao_divida"):
        load_history_files(spark, tmp_path / "short.csv")


def test_cli_ingests_csv_directory(spark, tmp_path):
    (input_dir := tmp_path / "files").mkdir()
    for client in (7, 8):
        (input_dir / f"{client}.csv").write_text(
            f"{CSV_HEADER}\n{client},{','.join(make_csv_fields(40))}\n"
        )
    main(
        [
            "ingest_applicant_csv",
            "--data",
            str(tmp_path),
            "--deliveries",
            str(input_dir),
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted(
        row[CLIENT]
        for row in OutputFolder(spark, tmp_path).read_table("accepted").collect()
    ) == [7, 8]

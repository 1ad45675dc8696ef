import pytest

from loanscope.cli import discover_jobs, main
from loanscope.sources.outputs import OutputFolder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_saves_and_prints_result_when_job_writes_no_output(
    spark, small_dir, tmp_path, capsys
):
    main(["target_balance", "--data", small_dir, "--output", str(tmp_path)])
    assert "payers_per_defaulter" in capsys.readouterr().out
    assert OutputFolder(spark, tmp_path).read_table("target_balance").count() == 2

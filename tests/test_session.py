import subprocess
import sys

import pytest

from loanscope import session
from loanscope.sources.outputs import OutputFolder


def test_checkpoints_and_default_output_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert OutputFolder(spark).location.path.startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        session.get_work_dir(spark)


def test_executor_zip_contains_importable_package(spark, tmp_path):
    archive = session.write_library(spark).path
    script = f"import sys; sys.path.insert(0, {archive!r}); import loanscope.training.passes as m; print(m.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, text=True
    ).startswith(archive)


def test_run_concurrently_propagates_exceptions(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)

import shutil
from dataclasses import replace

import pytest

from loanscope.models import bundle
from loanscope.models.store import load_models, load_production_model, save_models
from loanscope.plans.serving import score_requests, serve_bundle
from loanscope.sources.outputs import OutputFolder
from loanscope.streaming.jobs import stream_score_requests


def test_load_models_rejects_mismatched_feature_order(spark, small_dir, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    save_models(folder, "model", [load_production_model(spark, small_dir)])
    saved = folder.read_table("model").withColumnRenamed("feature_names", "names")
    folder.write_table(
        "model", saved.selectExpr("* EXCEPT (names)", "reverse(names) AS feature_names")
    )
    with pytest.raises(ValueError, match="another order"):
        load_models(folder.current("model"))


def test_stream_restart_rejects_changed_threshold(spark, small_dir, tmp_path):
    strict_model = replace(load_production_model(spark, small_dir), threshold=0.1)
    bundle.export_bundle_without_metrics(
        OutputFolder(spark, tmp_path / "bundle"), strict_model
    )
    stream_score_requests(spark, small_dir, tmp_path / "live")
    with pytest.raises(ValueError, match="begun with the model_fingerprint"):
        stream_score_requests(
            spark, small_dir, tmp_path / "live", bundle=tmp_path / "bundle"
        )


def test_serving_rejects_incomplete_bundle(spark, small_dir, tmp_path):
    bundle.export_bundle_without_metrics(
        OutputFolder(spark, tmp_path / "whole"), load_production_model(spark, small_dir)
    )
    shutil.copytree(
        tmp_path / "whole", tmp_path / "part", ignore=shutil.ignore_patterns("model")
    )
    with pytest.raises(FileNotFoundError, match="lacks the model"):
        serve_bundle(spark, small_dir, tmp_path / "part")

import numpy as np
import pytest

from loanscope.models import risk_model
from loanscope.models.scoring import score
from loanscope.models.store import (
    load_production_model,
    load_stored_models,
    save_and_reload,
)
from loanscope.schema import FEATURES
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_random_tree, write_tables


def predict_tree(nodes: list[dict], values: np.ndarray) -> float:
    node = nodes[0]
    while node["feature"]:
        node = nodes[
            node[
                (
                    "yes_node"
                    if values[FEATURES.index(node["feature"])] < node["cut"]
                    else "no_node"
                )
            ]
        ]
    return node["leaf_value"]


@pytest.mark.parametrize("n_rows", [0, 1, 64, 1001])
def test_tree_predictions_match_naive_traversal_at_any_depth(
    spark, small_dir, tmp_path, n_rows
):
    rng = np.random.default_rng(7)
    trees = [make_random_tree(rng, depth) for depth in (0, 2, 9, 16, 0, 16)]
    rows = [
        {"tree_id": i, "modelo": "boosted", "nodes": nodes}
        for i, nodes in enumerate(trees)
    ]
    model = load_production_model(
        spark, write_tables(small_dir, tmp_path, model_trees=rows)
    )
    feature_matrix = rng.choice([-1, 0, 1, 2, 3, 4, np.nan], (len(FEATURES), n_rows))
    expected = [
        sum(predict_tree(nodes, features) for nodes in trees)
        for features in feature_matrix.T
    ]
    assert model.trees.add_leaf_values(
        feature_matrix, np.zeros(n_rows)
    ).tolist() == pytest.approx(expected, abs=1e-12)


def test_save_and_reload_preserves_model_scores(spark, awkward_dir, tmp_path):
    applicants_df = read_table(spark, awkward_dir, "applicants")
    models = list(load_stored_models(spark, awkward_dir).values())
    for model, reloaded in zip(
        models,
        save_and_reload(OutputFolder(spark, tmp_path), "models", models),
        strict=True,
    ):
        assert_same_rows(score(applicants_df, reloaded), score(applicants_df, model))


def test_rejects_model_too_large_to_broadcast(spark, small_dir, monkeypatch):
    monkeypatch.setattr(risk_model, "MAX_SENT_NODES", 100)
    with pytest.raises(ValueError, match="too many to send at once"):
        score(
            read_table(spark, small_dir, "applicants"),
            load_production_model(spark, small_dir),
        )


def test_raises_on_missing_model_or_split_gains(spark, small_dir):
    with pytest.raises(ValueError, match="no stored model is named linear"):
        load_stored_models(spark, small_dir, ["linear"])
    with pytest.raises(ValueError, match="without split gains"):
        load_production_model(spark, small_dir).importances()

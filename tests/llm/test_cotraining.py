import numpy as np
import pytest

from loanscope.llm.cotraining import fit_quality_model
from loanscope.llm.logistic import LogisticModel, sigmoid
from loanscope.llm.queries import quality_scores, read_corpus_table
from loanscope.sources.tables import small_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)


def labels(spark, rows):
    return small_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return read_corpus_table(spark, medium_dir, "documents"), read_corpus_table(
        spark, medium_dir, "labels"
    )


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"))


def test_held_out_predictions_are_accurate_and_calibrated(tables, model):
    docs_df, labels_df = tables
    scored_pdf = (
        model.score(docs_df)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert (scored_pdf.keep == scored_pdf.quality).mean() >= 0.97
    assert scored_pdf.keep[scored_pdf.quality == 1].mean() >= 0.99
    for column in ("score", "content_score", "metadata_score"):
        assert scored_pdf[column].mean() == pytest.approx(
            scored_pdf.quality.mean(), abs=0.06
        )
        assert (
            (scored_pdf[column] - scored_pdf.quality) ** 2
        ).mean() < scored_pdf.quality.var()


def test_both_views_learn_from_pseudo_labels_regardless_of_partitioning(tables, model):
    docs_df = tables[0]
    labels_df = tables[1].where("doc_id % 2 = 0")
    baseline = fit_quality_model(docs_df, labels_df, n_rounds=0)
    repartitioned = fit_quality_model(docs_df.repartition(5), labels_df)
    assert baseline.n_pseudo_labels == 0 and model.n_pseudo_labels > 500
    for name, view in model.views.items():
        assert not np.allclose(view.weights, baseline.views[name].weights)
        assert np.allclose(view.weights, repartitioned.views[name].weights)


def test_job_scores_every_document(spark, small_dir):
    scored_pdf = quality_scores(spark, small_dir).toPandas()
    assert (
        sorted(scored_pdf.doc_id) == list(range(200))
        and 0.7 < scored_pdf.keep.mean() < 0.95
    )


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "spam " * 600_000, "twice", "twice"]
    docs_df = documents(spark, texts, [*range(7), 7, 7]).union(
        small_table(spark, [[None] * 5], DOCUMENT_SCHEMA)
    )
    docs_df = with_clashing_columns(docs_df, "score", "features", "label", "quality")
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == 10 and all(
        0 <= row.score <= 1 and row.features == "extra" for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id == 7}) == 1

    labels_df = labels(
        spark, [(3, 1), (4, 1), (6, 1), (6, 0), (7, None), (None, 0), (99, 0)]
    )
    keep_by_doc_id = {
        row.doc_id: row.keep
        for row in fit_quality_model(docs_df, labels_df).score(docs_df).collect()
    }
    assert keep_by_doc_id[3] and keep_by_doc_id[4] and not keep_by_doc_id[6]


@pytest.mark.parametrize("known", [[], [(0, 1)]])
def test_keeps_all_documents_when_there_are_no_negative_labels(spark, known):
    docs_df = documents(spark, ["One text.", "### $$$"])
    assert [
        row.keep
        for row in fit_quality_model(docs_df, labels(spark, known))
        .score(docs_df)
        .collect()
    ] == [True, True]


def test_handles_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert (
        fit_quality_model(docs_df, labels(spark, [(0, 1)])).score(docs_df).count() == 0
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 1, (20_000, 2))
    fitted_model = LogisticModel.fit(
        features, rng.random(20_000) < sigmoid(features @ [1.5, -2.0] + 1)
    )
    assert [*fitted_model.weights, fitted_model.bias] == pytest.approx(
        [1.5, -2.0, 1.0], abs=0.15
    )

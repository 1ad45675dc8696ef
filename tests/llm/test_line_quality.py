import itertools
import random
from collections import Counter

import numpy as np
import pytest

from loanscope.llm.crf import LinearChainCrf
from loanscope.llm.line_quality import fit_line_labeller, assess_line_quality
from loanscope.llm.queries import line_quality_verdicts, read_corpus_table
from loanscope.sources.tables import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return read_corpus_table(spark, medium_dir, "documents"), read_corpus_table(
        spark, medium_dir, "labels"
    )


@pytest.fixture(scope="module")
def labeller(tables):
    return fit_line_labeller(tables[0], tables[1].where("doc_id % 2 = 0"))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_forward_backward_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(itertools.product((0, 1), repeat=7)))
    scores = paths @ features @ crf.weights + crf.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    decoded = crf.decode(np.vstack([features, features]), np.array([7, 0, 7]))
    assert decoded.tolist() == 2 * paths[scores.argmax()].tolist()
    marginals, transition_counts = crf.expectations(features[None])
    path_probs = np.exp(scores) / np.exp(scores).sum()
    assert marginals[0] == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (paths[:, :-1] < paths[:, 1:]).sum(axis=1)
    )


def test_job_metrics_match_brute_force(spark, medium_dir, tables):
    expected = {row.doc_id: brute_force(row.text) for row in tables[0].collect()}
    results = line_quality_verdicts(spark, medium_dir).collect()
    assert {
        row.doc_id: tuple(row[name] for name in BASE_COLUMNS) for row in results
    } == expected
    assert not any(row.kept and row.base_failed for row in results)


def test_classifies_held_out_documents_accurately(tables, labeller):
    docs, labels = tables
    result = (
        assess_line_quality(docs, labeller)
        .where("NOT base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    result = result.toPandas()
    assert (
        result.kept[result.quality == 1].mean() >= 0.99
        and result.kept[result.quality == 0].mean() <= 0.1
    )


def test_removes_boilerplate_lines_and_filters_by_boilerplate_ratio(spark, labeller):
    rng = random.Random(0)
    content = "\n".join(random_prose(rng, 40) for _ in range(2))
    menus = [
        " | ".join(split_words(random_prose(rng, 15).lower().replace(".", "")))
        for _ in range(12)
    ]
    texts = ["\n".join([menus[0], content, menus[1]]), "\n".join([content, *menus])]
    results = assess_line_quality(documents(spark, texts), labeller).collect()
    assert [(row.content_text, row.kept) for row in results] == [
        (content, True),
        (content, False),
    ]


def test_handles_edge_case_rows(spark, labeller):
    ngram = "a b c d e f g h"
    long_text = random_prose(random.Random(0), 100_000).replace(". ", ".\n")
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram}\n{ngram} x\n{ngram}\r",
        "x " * 9,
        "<#>" * 5,
        long_text,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [None, 1] * 6), "kept", "n_words", "lines"
    )
    result_df = assess_line_quality(docs.coalesce(1), labeller)
    assert result_df.select(BASE_COLUMNS).collect() == [
        brute_force(text) for text in texts
    ]
    assert assess_line_quality(docs, labeller).select(BASE_COLUMNS).collect() == [
        brute_force(text) for text in texts
    ]
    assert assess_line_quality(docs.limit(0), labeller).count() == 0


@pytest.mark.parametrize("known", [[], [(0, 1), (1, None), (None, 0), (2, 0)]])
def test_labels_all_lines_as_content_without_boilerplate_training_data(spark, known):
    docs = documents(spark, [random_prose(random.Random(0), 30), "# " * 5, None])
    labeller = fit_line_labeller(
        docs, small_table(spark, known, "doc_id long, quality int")
    )
    assert [
        row.content_share for row in assess_line_quality(docs, labeller).collect()
    ] == [1, 1, 0]

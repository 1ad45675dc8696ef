import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit

from loanscope.llm.pitman_yor import score_documents
from loanscope.llm.queries import language_model_scores
from loanscope.llm.seating import PitmanYorPrior
from loanscope.llm.statements import UNIGRAM_BASE_SCORES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
    split_words,
)

PRIOR = PitmanYorPrior(discount=0.6, strength=2.0)
END_TOKEN = " "


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that tracks every table and reseats one customer at a time."""

    def __init__(self, vocabulary_size):
        self.tables = defaultdict(list)
        self.guests = Counter()
        self.occupied = Counter()
        self.vocabulary_size = vocabulary_size
        self.rng = random.Random(0)

    def probability(self, ngram):
        if not ngram:
            return 1 / self.vocabulary_size
        table_sizes = self.tables[ngram]
        context = ngram[:-1]
        counts = (
            sum(table_sizes),
            len(table_sizes),
            self.guests[context],
            self.occupied[context],
        )
        return PRIOR.predict(*counts, self.probability(ngram[1:]))

    def add(self, ngram):
        sizes, context = self.tables[ngram], ngram[:-1]
        new_weight = (
            PRIOR.strength + PRIOR.discount * self.occupied[context]
        ) * self.probability(ngram[1:])
        (table,) = self.rng.choices(
            range(len(sizes) + 1),
            [*(size - PRIOR.discount for size in sizes), new_weight],
        )
        if table == len(sizes):
            sizes.append(0)
            self.occupied[context] += 1
            if context:
                self.add(ngram[1:])
        sizes[table] += 1
        self.guests[context] += 1

    def remove(self, ngram):
        sizes, context = self.tables[ngram], ngram[:-1]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.guests[context] -= 1
        if not sizes[table]:
            del sizes[table]
            self.occupied[context] -= 1
            if context:
                self.remove(ngram[1:])


def extract_ngrams(text, order):
    tokens = [END_TOKEN] * (order - 1) + split_words(text, lower=True) + [END_TOKEN]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def assert_base_columns(scored, docs):
    expected = (
        duckdb.connect().register("documents", docs).sql(UNIGRAM_BASE_SCORES).df()
    )
    actual, expected = (
        pdf[expected.columns].sort_values("doc_id").astype(float)
        for pdf in (scored, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_sampler(spark, order):
    rng = random.Random(order)
    phrases = [random_prose(rng, 3, "a b c") for _ in range(25)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 8))) for _ in range(120)]
    train_ngrams = [
        ngram for text in texts[30:] for ngram in extract_ngrams(text, order)
    ]
    model = ReferenceSampler(len({ngram[-1] for ngram in train_ngrams}) + 1)
    probs = Counter()
    for ngram in train_ngrams:
        model.add(ngram)
    for sweep in range(30):
        for ngram in train_ngrams:
            model.remove(ngram)
            model.add(ngram)
        if sweep >= 10:
            probs.update(
                {
                    ngram: model.probability(ngram) / 20
                    for text in texts
                    for ngram in extract_ngrams(text, order)
                }
            )

    scored = score_documents(
        documents(spark, texts),
        col("doc_id") < 30,
        order,
        PRIOR,
        burn_in=3,
        n_samples=4,
    )
    expected = [
        sum(math.log10(probs[ngram]) for ngram in extract_ngrams(text, order))
        for text in texts
    ]
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=0.06
    )


def compute_table_count_weights(n_customers):
    """Return the unnormalized weight of each table count by enumerating seatings one customer at a time."""
    weights = Counter({(): 1.0})
    for _ in range(n_customers):
        next_weights = Counter()
        for sizes, weight in weights.items():
            next_weights[(*sizes, 1)] += weight
            for table, size in enumerate(sizes):
                next_weights[
                    (*sizes[:table], size + 1, *sizes[table + 1 :])
                ] += weight * (size - PRIOR.discount)
        weights = next_weights
    return np.bincount([len(sizes) for sizes in weights], list(weights.values()))


def test_table_counts_follow_exact_conditional_distribution():
    samples = PRIOR.draw_tables(
        np.full(100_000, 6), np.full(100_000, 1.7), np.random.default_rng(0)
    )
    expected = compute_table_count_weights(6) * 1.7 ** np.arange(7)
    assert np.bincount(samples) / len(samples) == pytest.approx(
        expected / expected.sum(), abs=0.005
    )


def test_large_customer_count_is_sampled_in_chunks_at_the_same_table_rate():
    customers = np.array([0, 1, 100_000] + [250] * 400)
    tables = PRIOR.draw_tables(customers, customers * 0.3, np.random.default_rng(0))
    assert list(tables[:2]) == [0, 1] and tables[2] == pytest.approx(
        tables[3:].sum(), rel=0.03
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored = language_model_scores(spark, medium_dir).toPandas()
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    assert_base_columns(
        scored,
        docs.assign(
            held_out=[zlib.crc32(str(i).encode()) % 5 == 1 for i in docs.doc_id]
        ),
    )
    held_out = scored[scored.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_edge_case_scores_are_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "Word a " * 100_000, "twice", "twice", "unseen words"]
    docs = documents(spark, texts, [*range(6), None, 7, 7, 8])
    held_out = col("doc_id") % 4 == 0
    clashing_df = with_clashing_columns(docs, "score", "held_out", "block")
    scored = score_documents(clashing_df, held_out, n_samples=1).toPandas()
    sql_input = docs.withColumn("held_out", coalesce(held_out, lit(False))).toPandas()
    # The reference SQL groups by id, so make duplicate ids unique by perturbing them within the tolerance.
    assert_base_columns(
        scored,
        sql_input.assign(doc_id=sql_input.doc_id * (1 + 1e-12 * sql_input.index)),
    )
    rescored = score_documents(docs.coalesce(1), held_out, n_samples=1).toPandas()
    assert (
        sorted(scored.score) == pytest.approx(sorted(rescored.score), rel=1e-12)
        and (scored.score < 0).all()
    )


def test_handles_empty_training_set(spark):
    assert (
        score_documents(
            documents(spark, []), lit(False), burn_in=0, n_samples=1
        ).count()
        == 0
    )
    (row,) = score_documents(
        documents(spark, ["a b"]), lit(True), burn_in=0, n_samples=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )

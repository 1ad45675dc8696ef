import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanscope.llm import multiprobe
from loanscope.llm.multiprobe import nearest_neighbours
from loanscope.llm.queries import embedding_neighbours
from loanscope.llm.stable_hashing import HashFamily, perturbations
from loanscope.sources.tables import small_table
from tests.llm.corpora import with_clashing_columns


def make_embeddings(spark, rows):
    return small_table(spark, rows, "vec_id long, embedding array<double>")


def collect_neighbours(result_df):
    neighbours = {}
    for row in sorted(result_df.collect()):
        neighbours.setdefault(row.query_id, []).append(row)
    return neighbours


def recall(neighbours, vectors, k):
    hits = 0
    for query_id, rows in neighbours.items():
        scores = vectors @ vectors[query_id]
        exact_top_k = [
            i
            for i in np.lexsort((np.arange(len(vectors)), -scores.round(12)))
            if i != query_id
        ][:k]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(neighbours))


def test_job_meets_recall_target(spark, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = collect_neighbours(embedding_neighbours(spark, medium_dir))
    assert list(neighbours) == list(range(0, len(embeddings), 20))
    assert recall(neighbours, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.9


def test_recall_holds_beyond_trial_queries_with_varying_norms_skew_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(multiprobe, "TILE_ROWS", 64)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 16)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    neighbours = collect_neighbours(
        nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 10, n_trial_queries=100)
    )
    assert len(neighbours) == 600 and recall(neighbours, vectors, 10) >= 0.9


def test_multilevel_candidate_merge_matches_single_pass_merge(spark, monkeypatch):
    df = make_embeddings(
        spark,
        enumerate(
            np.random.default_rng(2).integers(1, 5, (600, 6)).astype(float).tolist()
        ),
    )
    single_pass = collect_neighbours(
        nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 10)
    )
    monkeypatch.setattr(multiprobe, "FAN_IN", 3)
    assert (
        collect_neighbours(nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 10))
        == single_pass
    )


def test_skips_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0]),
        (9, [-2.0, 1.0]),
        (9, [7.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 1.0])]
    )
    df = with_clashing_columns(df, "vector", "bucket", "score", "copy")
    neighbours = collect_neighbours(nearest_neighbours(df, df, 20))
    assert list(neighbours) == [3, 4, 5, 9]
    assert [(row.vec_id, row.score) for row in neighbours[5]] == [
        (3, 1.0),
        (4, 1.0),
        (9, -2.0),
    ]


def test_returns_no_neighbours_when_corpus_is_empty_or_contains_only_the_query(spark):
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert nearest_neighbours(single_row_df, single_row_df, 3).count() == 0
    result_df = nearest_neighbours(single_row_df, make_embeddings(spark, []), 3)
    assert result_df.count() == 0
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_perturbations_are_ordered_by_expected_squared_distance():
    boundary_dist = np.sort(
        np.random.default_rng(0).uniform(0, 0.5, (200_000, 3)), axis=1
    )
    cost = {
        0: np.zeros(3),
        1: (boundary_dist**2).mean(axis=0),
        -1: ((1 - boundary_dist) ** 2).mean(axis=0),
    }

    def compute_expected_cost(perturbation):
        return sum(cost[delta][rank] for rank, delta in enumerate(perturbation))

    lowest_costs = sorted(
        map(compute_expected_cost, itertools.product(cost, repeat=3))
    )[:12]
    assert list(map(compute_expected_cost, perturbations(3, 12))) == pytest.approx(
        lowest_costs, abs=0.005
    )


def test_probing_finds_neighbours_outside_the_query_bucket():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(500, 20))
    neighbours = queries + 0.3 * rng.normal(size=queries.shape)
    family = HashFamily(20, 1.0, n_tables=1, n_probes=32, n_hashes=8, width=1.5)
    hits = family.probes(queries) == family.buckets(
        neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
    )
    assert hits[:, 0].mean() < 0.4 and hits.any(axis=1).mean() > 0.85

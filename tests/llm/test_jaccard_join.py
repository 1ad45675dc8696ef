import itertools
import random
from fractions import Fraction

import duckdb
import pytest

from loanscope.llm import jaccard_join, overlap_tiles
from loanscope.llm.components import connected_components
from loanscope.llm.jaccard_join import (
    JaccardJoin,
    _choose_size_boundary,
    drop_near_duplicates,
)
from loanscope.llm.queries import near_duplicate_components
from loanscope.llm.statements import NEAR_DUPLICATE_COMPONENTS
from loanscope.sources.tables import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
    split_words,
)


def shingles(text, n):
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force(texts, n, threshold):
    sets = [shingles(text, n) for text in texts]
    links = {
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }
    labels = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    representative_links = {
        (a, b)
        for a, b in links
        if sets.index(sets[a]) == a and sets.index(sets[b]) == b
    }
    return [
        (i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(sets)
    ], representative_links


def make_near_duplicate_texts(seed):
    """Generate near-duplicate texts of varying length from chained and branching edits. Many share a common line."""
    rng = random.Random(seed)
    common_line = random_prose(rng, 12).split()
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (1, 2, 4, 6, 10, 16, 25, 40, 60, 120, 300):
        variants = [
            random_prose(rng, n_words).split()
            + (common_line if rng.random() < 0.6 else [])
        ]
        for _ in range(22):
            variant = list(rng.choice(variants[-3:] if n_words % 20 else variants))
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[pos : pos + rng.randint(0, 2)] = random_prose(rng, 2).split()[
                : rng.randint(0, 2)
            ]
            variants.append(variant)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("n_words", "threshold", "boundary"),
    [
        (4, 0.85, None),
        (5, 0.8, 0),
        (4, 0.85, 40),
        (3, 0.7, 10**6),
        (1, 0.3, 5),
        (2, 1, None),
    ],
)
def test_components_and_links_match_brute_force_for_any_size_boundary(
    spark, n_words, threshold, boundary
):
    texts = make_near_duplicate_texts(n_words)
    components, links = brute_force(texts, n_words, threshold)
    join = JaccardJoin.build(documents(spark, texts), n_words, threshold, boundary)
    assert sorted(join.components().collect()) == components
    assert sorted((row.doc_a, row.doc_b) for row in join.links().collect()) == sorted(
        links
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(words),
        " ".join(words[:20]).upper(),
        "\n".join(words),
        " ".join(words[4:]),
    ]
    join = JaccardJoin.build(documents(spark, texts), 4, 0.85)
    assert join.links().collect() == [(0, 1, 0.85)]
    assert sorted(join.representatives().collect()) == [(0, 0), (1, 1), (2, 0), (3, 3)]


@pytest.fixture
def compared(monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        pair_counts.append(candidates.toDF("a", "b").distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return pair_counts


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, compared):
    base = random_prose(random.Random(0), 200).split()
    texts = [
        " ".join([*base[: i % 200], f"edit{i}", *base[i % 200 :]]) for i in range(1500)
    ]
    assert {
        row.component_id
        for row in JaccardJoin.build(documents(spark, texts)).components().collect()
    } == {0}
    assert sum(compared) < 10 * len(texts)


def test_large_cluster_just_below_threshold_is_compared_in_tiles(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(overlap_tiles, "TILE_SHINGLES", 50_000)
    rng = random.Random(0)
    base = random_prose(rng, 150).split()
    edits = [rng.sample(range(4, 146), 2) for _ in range(300)]
    texts = [
        " ".join(f"edit{i}" if j in idxs else word for j, word in enumerate(base))
        for i, idxs in enumerate(edits)
    ]
    components_df = JaccardJoin.build(documents(spark, texts), 4, 0.88).components()
    expected, _ = brute_force(texts, 4, 0.88)
    assert (
        sorted(components_df.collect()) == expected
        and 5 < len({row[2] for row in expected}) < len(texts) - 5
    )
    assert sum(compared) < 20 * len(texts)


def test_tiled_comparison_alone_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_PAIRED", 0)
    monkeypatch.setattr(overlap_tiles, "TILE_SHINGLES", 1000)
    texts = make_near_duplicate_texts(0)
    components_df = JaccardJoin.build(documents(spark, texts), 4, 0.85).components()
    assert sorted(components_df.collect()) == brute_force(texts, 4, 0.85)[0]


def test_size_boundary_depends_on_scan_cost(spark):
    schema = "n_shingles long, prefix int, scan_cost long"
    assert (
        _choose_size_boundary(
            small_table(spark, [(20, 3, 3000), (50, 8, 8000), (900, 140, 9000)], schema)
        )
        == 51
    )
    assert (
        _choose_size_boundary(
            small_table(spark, [(20, 3, 3000), (50, 8, 16), (900, 140, 9000)], schema)
        )
        == 21
    )


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(NEAR_DUPLICATE_COMPONENTS).fetchall())
    assert sorted(near_duplicate_components(spark, small_dir).collect()) == expected


def test_handles_edge_case_rows(spark):
    long_text = random_prose(random.Random(0), 100_000)
    texts = [
        None,
        None,
        " ",
        long_text,
        long_text + " more",
        "twice",
        "twice",
        "other",
        "Twice",
        "nameless",
    ]
    docs = documents(spark, texts, [0, 1, 2, 4, 3, 5, 5, 5, None, None])
    docs = with_clashing_columns(docs, "shingles", "component_id", "set_id", "row")
    actual = [
        (row.doc_id, row.component_id)
        for row in JaccardJoin.build(docs).components().collect()
    ]
    expected = [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, None),
    ]
    assert sorted(actual, key=str) == expected
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, 1, 2, 3, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(600), 600)
    links = small_table(
        spark,
        [*itertools.pairwise(nodes), (700, 701), (701, 700), (800, 800)],
        "a long, b long",
    )
    assert dict(connected_components(links).collect()) == {
        **dict.fromkeys(range(1, 600), 0),
        701: 700,
    }

import random
from collections import Counter

import pytest

from loanscope.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from loanscope.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)

CYCLIC_WEIGHTS = cyclic_weights([1, 2, 3])


def collect_targets(plan_df):
    return {row.source: row.target for row in plan_df.collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 900, "a": 10, "é": 130, None: 60}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], sources=list(sizes)
    )
    assert collect_targets(plan_mix(docs, CYCLIC_WEIGHTS)) == pytest.approx(
        {"B": 500, "a": 30, "é": 390, None: 180}
    )


def test_assigns_weights_to_many_sources_in_code_point_order(spark):
    names = sorted(
        f"{letter}{i}" for letter in ("", "Z", "z", "Ａ", "😀") for i in range(60)
    )
    docs = documents(
        spark, ["one two"] * 300, sources=random.Random(0).sample(names, 300)
    )
    assert collect_targets(plan_mix(docs, CYCLIC_WEIGHTS)) == pytest.approx(
        {name: 1 + i % 3 for i, name in enumerate(names)}
    )


def test_each_source_is_within_one_document_of_its_target(spark, medium_dir):
    plan_df = source_mix(spark, medium_dir)
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()
    plan_pdf = plan_df.toPandas()
    for _, group in plan_pdf.groupby("source"):
        expected = group.target.iloc[0] / group["size"].sum()
        assert (group.source_size == group["size"].sum()).all()
        assert ((group.copies - expected).abs() < 1).all() and abs(
            group.copies.sum() - expected * len(group)
        ) < 1
        assert abs(group.taken.sum() - group.target.iloc[0]) < group["size"].max()
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        plan_pdf["size"].sum()
    )


def test_sampling_of_skewed_duplicates_is_independent_of_partitioning(spark):
    docs = documents(
        spark, ["same four words here"] * 3000, sources=["hot", "hot", "cold"] * 1000
    )
    weight_fn = named_weights({"hot": 1, "cold": 3})
    baseline = sorted(plan_mix(docs.repartition(7), weight_fn).collect())
    assert baseline == sorted(plan_mix(docs.coalesce(1), weight_fn).collect())
    assert baseline != sorted(plan_mix(docs, weight_fn, seed=1).collect())
    assert sum(row.copies for row in baseline if row.source == "hot") == 750


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "twice", "twice", None]
    docs = documents(
        spark, texts, [*range(6), None, 7, 7, 8], [None, ""] * 4 + ["", "mute"]
    )
    plan = plan_mix(
        with_clashing_columns(docs, "size", "doc", "rank", "slice", "Target"),
        CYCLIC_WEIGHTS,
    ).collect()
    assert Counter((row.text, row.size) for row in plan) == Counter(
        (text, len(split_words(text))) for text in texts
    )
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in plan)
    assert {(row.doc, row["rank"], row["a.b c"]) for row in plan} == {("extra",) * 3}
    assert [(row.target, row.copies) for row in plan if row.source == "mute"] == [
        (0, 0)
    ]
    assert plan_mix(documents(spark, []), CYCLIC_WEIGHTS).count() == 0


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b", "c d e f"], sources=["in", "out"]), "copies", "row"
    )
    mixed_df = mix_sources(docs, named_weights({"in": 1}))
    assert (
        mixed_df.columns == docs.columns
        and mixed_df.collect() == docs.where("doc_id = 0").collect() * 3
    )

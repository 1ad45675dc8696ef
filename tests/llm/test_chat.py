"""All conversations in these tests are synthetic."""

import hashlib
import itertools
from collections import Counter

from pyspark.sql.functions import col

from loanscope.llm.chat import (
    digest_conversations,
    escape,
    expand_prefix_targets,
    parse_turns,
    unescape,
)
from loanscope.llm.queries import read_corpus_table
from loanscope.sources.tables import small_table
from tests.llm.corpora import with_clashing_columns


def make_conversations(spark, rows):
    return small_table(spark, rows, "conv_id long, turn long, role string, text string")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digest(turns):
    target_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(target_text),
        sha256(target_text),
    )


def collect_digests(turns_df):
    examples_df = expand_prefix_targets(turns_df, keep_unanswered=True)
    return {row[0]: row[1:5] for row in digest_conversations(examples_df).collect()}


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Yes?"),
        ("user", "Say </turn>"),
        ("assistant", "</turn>"),
        ("user", "Bye"),
    ]
    turns_df = make_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    first, second = sorted(expand_prefix_targets(turns_df).collect())
    assert (
        first.text == "<turn>user<text>Hi 😀</turn>\n<turn>assistant<text>Yes?</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn>user<text>Say <\\/turn></turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    assert [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ] == ["Yes?", "<\\/turn>"]


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    parts = ["<", "\\", "/", "turn>", "text>", "\n", "é"]
    texts = [
        "".join(combo) for n in range(6) for combo in itertools.product(parts, repeat=n)
    ]
    turns_df = make_conversations(
        spark, [(i, 0, text, text) for i, text in enumerate(texts)]
    )
    escaped = escape(col("text"))
    assert (
        turns_df.where(
            (unescape(escaped) != col("text")) | escaped.rlike("</?turn>|<text>")
        ).count()
        == 0
    )
    parsed_df = expand_prefix_targets(turns_df, keep_unanswered=True).select(
        "conv_id", parse_turns(col("text"))
    )
    assert sorted(parsed_df.collect()) == [
        (i, [(text, text)]) for i, text in enumerate(texts)
    ]


def test_corpus_conversations_round_trip(spark, medium_dir):
    turns_df = read_corpus_table(spark, medium_dir, "conversations")
    grouped = itertools.groupby(sorted(turns_df.collect()), key=lambda row: row.conv_id)
    assert collect_digests(turns_df) == {
        key: expected_digest([(row.role, row.text) for row in rows])
        for key, rows in grouped
    }


def test_long_conversation_is_split_across_partitions_with_same_output(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    turn_counts = {1: 601, 2: 10, 3: 11, None: 40}
    rows = [
        (key, i // 3, ("user", "assistant")[i % 2], f"é {i % 5}")
        for key, n in turn_counts.items()
        for i in range(n)
    ]
    turns_df = make_conversations(session, rows)
    unsplit_df, split_df = (
        expand_prefix_targets(turns_df, keep_unanswered=True, turns_per_task=n)
        for n in (1000, 10)
    )
    assert Counter(split_df.collect()) == Counter(unsplit_df.collect())
    partition_ids = (
        split_df.selectExpr("conv_id", "spark_partition_id() AS task")
        .toPandas()
        .query("conv_id == 1")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.35


def test_handles_edge_case_rows(spark):
    long_text = "on and " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
        (2, 0, "user", ""),
    ]
    turns_df = with_clashing_columns(
        make_conversations(spark, rows), "body", "formatted", "end", "n_turns"
    )
    replies = [("assistant", text) for text in "aab"]
    assert collect_digests(turns_df) == {
        1: expected_digest([("", ""), *replies, ("user", "last")]),
        2: expected_digest([("user", "")]),
        None: expected_digest([("assistant", ""), ("assistant", long_text)]),
    }
    assert expand_prefix_targets(turns_df).count() == 5
    assert collect_digests(turns_df.limit(0)) == {}

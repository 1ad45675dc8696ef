import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.llm.difference_cover import COVER, PERIOD, sorted_buckets
from loanscope.llm.queries import read_corpus_table, repeated_passages
from loanscope.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
)


def brute_force_dedup(texts, length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, length, **options):
    actual = (
        remove_duplicate_substrings(documents(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept_bytes) for row in actual] == list(
        brute_force_dedup(texts, length)
    )
    for row, text in zip(actual, texts):
        bounds = [0, *(offset for span in row.removed for offset in span), row.n_bytes]
        parts = (
            (text or "").encode()[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2])
        )
        assert row.text == (
            None
            if text is None
            else "".join(part.decode(errors="ignore") for part in parts)
        )


def test_difference_cover_spans_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xffb\0", b"abcabd"]),
            st.integers(1, 150),
        )
    )
)
def test_concatenated_buckets_match_suffix_array(runs):
    data = b"".join(pattern * n_repeats for pattern, n_repeats in runs[:8])
    buckets = sorted_buckets(
        np.frombuffer(data, np.uint8), np.arange(len(data)), bucket_size=64
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize(
    ("length", "max_pieces"),
    [(200, 1000), (200, 3), (25, 1000), (13, 2), (3, 1000), (1, 1000)],
)
def test_dedup_is_exact_regardless_of_hot_anchor_splitting(spark, length, max_pieces):
    rng = random.Random(length)
    passage = random_prose(rng, 90)
    duplicate = random_prose(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
        duplicate.replace(".", "!", 3),
        "z" * length,
        "y" * (length + 1),
        "tick " * 300,
    ]
    texts += [
        random_prose(rng, 40)
        + passage[rng.randint(0, 150) : rng.randint(300, 600)]
        + random_prose(rng, 9)
        for _ in range(40)
    ]
    texts += [f"{edge}{'ü' * length}{edge}" for edge in "éèƩ"] + [
        random_prose(rng, 60) * 2,
        random_prose(rng, 400),
    ]
    assert_matches_brute_force(spark, texts, length, max_pieces_per_anchor=max_pieces)


def test_matches_require_min_length_and_do_not_span_documents(spark):
    rng = random.Random(0)
    short, exact, split = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (199, 200, 300)
    )
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        f"7{exact}8",
        split[:150],
        split[150:],
        split,
    ]
    actual = (
        remove_duplicate_substrings(documents(spark, texts).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*texts[:2], "56", "78", *texts[4:]]


def test_deduplicates_very_long_texts(spark):
    rng = random.Random(0)
    long_text = random_prose(rng, 60_000)
    assert_matches_brute_force(
        spark,
        [long_text + long_text[65_000:66_000], long_text[-500:] + "a" * 100_000],
        200,
    )


def test_deduplicates_text_with_thousands_of_repeats(spark):
    rng = random.Random(0)
    separator = "é" * 15
    segments = [
        "".join(rng.choices("abcdefgh", k=40)) + rng.choice("éè") for _ in range(5000)
    ]
    assert_matches_brute_force(
        spark, [separator.join(segments), random_prose(rng, 40), separator], 25
    )


def test_handles_invalid_ids_column_collisions_and_empty_input(spark):
    rng = random.Random(0)
    duplicate, first, second = (random_prose(rng, 80) for _ in range(3))
    docs = documents(
        spark,
        [duplicate, duplicate, first, second, random_prose(rng, 80)],
        [1, 1, None, None, 1],
    )
    actual = remove_duplicate_substrings(
        with_clashing_columns(docs, "data", "singles", "removed", "row_id", "others")
    ).collect()
    assert sorted(len(row.removed) for row in actual) == [0, 0, 0, 1, 1]
    assert {"", first, second} < {row.text for row in actual}
    assert {(row.data, row.singles, row.row_id, row["a.b c"]) for row in actual} == {
        ("extra",) * 4
    }
    assert remove_duplicate_substrings(docs.limit(0)).count() == 0


def test_repeated_passages_job_matches_brute_force(spark, small_dir):
    texts = [
        row.text
        for row in read_corpus_table(spark, small_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            i,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, (text, (spans, kept_bytes)) in enumerate(
            zip(texts, brute_force_dedup(texts, 200))
        )
    ]
    assert sorted(repeated_passages(spark, small_dir).collect()) == expected

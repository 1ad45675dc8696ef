import math
import os
import random
import string
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanscope.llm import corpus_search, retrieval_packing, window_filling
from loanscope.llm.bm25 import Bm25, InvertedIndex, QueryBatch
from loanscope.llm.queries import TOKENIZER_FILE, packed_pieces, read_corpus_table
from loanscope.llm.retrieval_packing import pack_by_retrieval
from loanscope.session import ship_library
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_lengths(pieces):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (
        ordered.groupby("sequence_id").length.cumsum() - ordered.length
        == ordered.offset
    ).all()
    return ordered.groupby("sequence_id").length.sum()


def brute_force_bm25_scores(texts):
    """Return the pairwise BM25 matrix. Each row queries with all terms of one text; each column is a document."""
    counts = [
        Counter(word.strip(string.punctuation) for word in split_words(text, True))
        for text in texts
    ]
    doc_freqs = Counter(term for term_counts in counts for term in term_counts)
    idf = {
        term: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = np.mean([term_counts.total() for term_counts in counts])

    def score_document(term_counts):
        saturation = 1.2 * (0.25 + 0.75 * term_counts.total() / mean_length)
        weights = {
            term: idf[term] * tf * 2.2 / (tf + saturation)
            for term, tf in term_counts.items()
        }
        return [
            sum(weights[term] for term in query.keys() & term_counts.keys())
            for query in counts
        ]

    return np.array([score_document(term_counts) for term_counts in counts]).T


def count_misplaced_pieces(pieces, texts, ids):
    """Count pieces that cannot be placed as their seed's top-scoring unused neighbour under any packing order."""
    scores = brute_force_bm25_scores(texts)
    index_by_id = {doc_id: i for i, doc_id in enumerate(ids)}
    unused = {
        p.instance: p.doc_id for p in pieces.itertuples() if p.offset and not p.start
    }
    sequences = [
        list(group.itertuples())
        for _, group in pieces.sort_values("offset").groupby("sequence_id")
    ]
    n_valid, prev_n_valid = [1] * len(sequences), None

    def is_top_match(piece, preceding):
        seen = {p.doc_id for p in preceding}
        row = scores[index_by_id[preceding[0].doc_id]]
        others = [
            row[index_by_id[doc_id]] for doc_id in unused.values() if doc_id not in seen
        ]
        return not others or (
            piece.doc_id not in seen
            and row[index_by_id[piece.doc_id]] >= max(others) * (1 - 1e-6)
        )

    while n_valid != prev_n_valid:
        prev_n_valid = list(n_valid)
        for i, seq in enumerate(sequences):
            while (
                seq[0].instance not in unused
                and (n := n_valid[i]) < len(seq)
                and is_top_match(seq[n], seq[:n])
            ):
                if not seq[n].start:
                    del unused[seq[n].instance]
                n_valid[i] += 1
    return len(pieces) - sum(n_valid)


def make_corpus_with_duplicates(spark, data_dir, n_documents):
    """Return texts and ids for a corpus in which every sixth document appears three times."""
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .limit(n_documents)
        .collect()
    )
    rows += rows[::6] * 2
    return [row.text for row in rows], [row.doc_id for row in rows]


def test_seed_queries_use_all_document_terms(spark, medium_dir, tokenizer_file):
    texts, ids = make_corpus_with_duplicates(spark, medium_dir, 240)
    pieces = pack_by_retrieval(
        documents(spark, texts, ids), tokenizer_file, 1
    ).toPandas()
    assert count_misplaced_pieces(pieces, texts, ids) == 0


def test_retrieves_neighbours_from_all_shards(spark, medium_dir, tokenizer_file):
    texts, ids = make_corpus_with_duplicates(spark, medium_dir, 240)
    pieces = pack_by_retrieval(
        documents(spark, texts, ids), tokenizer_file, 1, shard_bytes=100_000
    ).toPandas()
    assert (pieces.instance // 2**32).nunique() > 5
    assert count_misplaced_pieces(pieces, texts, ids) == 0


def test_requeries_seeds_when_candidates_are_exhausted(
    spark, medium_dir, tokenizer_file, encode, monkeypatch
):
    monkeypatch.setattr(window_filling, "_RANKS_PER_PASS", 12)
    monkeypatch.setattr(corpus_search, "_MERGED_AT_ONCE", 2)
    monkeypatch.setattr(retrieval_packing, "_PIECES_AT_ONCE", 20)
    texts, ids = make_corpus_with_duplicates(spark, medium_dir, 30)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = pack_by_retrieval(
            documents(spark, texts, ids), tokenizer_file, 1, shard_bytes=30_000
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert count_misplaced_pieces(pieces, texts, ids) == 0
    reassembled = pieces.sort_values("start").groupby("instance").ids.apply(b"".join)
    assert sorted(reassembled) == sorted(encode(text).tobytes() for text in texts)


def test_job_packs_every_token_exactly_once_into_full_sequences(
    spark, medium_dir, encode
):
    pieces = packed_pieces(spark, medium_dir).toPandas()
    token_ids = {
        row.doc_id: encode(row.text)
        for row in read_corpus_table(spark, medium_dir, "documents").collect()
    }
    packed_counts = Counter()
    for piece in pieces.sort_values("start").itertuples():
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert lengths.max() == 2048 and (lengths < 2048).sum() <= 1


def test_sequences_are_grouped_by_topic_across_shards_and_partitionings(
    spark, tokenizer_file
):
    rng = random.Random(0)
    topics = [
        [f"{topic}{a}{b}" for a in "aeiou" for b in "klmnprst"] for topic in "bcdfghjv"
    ]
    texts = [
        " ".join(rng.choices(topics[i % 8], k=15) + ["the", "of"] * 3)
        for i in range(1600)
    ]
    first, second = (
        pack_by_retrieval(docs, tokenizer_file, 1, window=256, shard_bytes=100_000)
        .toPandas()
        .sort_values("ids")
        for docs in (documents(spark, texts).repartition(5), documents(spark, texts))
    )
    assert sorted(first.itertuples(index=False)) == sorted(
        second.itertuples(index=False)
    )
    assert (
        first.assign(topic=first.doc_id % 8).groupby("sequence_id").topic.nunique() == 1
    ).mean() > 0.75
    assert 1 < (get_sequence_lengths(first) < 256).sum() <= 8


def test_index_ranks_by_bm25():
    rng = np.random.default_rng(0)
    docs = [rng.zipf(1.5, rng.integers(1, 40)) % 60 for _ in range(50)]
    doc_freqs = rng.integers(50, 900, 60)
    lengths = np.array([len(doc) for doc in docs])
    index = InvertedIndex(
        np.concatenate(docs), lengths, doc_freqs, np.arange(60), Bm25(1000, 25.0)
    )

    def score(doc):
        counts = Counter(doc)
        idfs = {
            term: math.log(1 + (1000.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            for term in docs[0]
        }
        return sum(
            idf * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * len(doc) / 25))
            for t, idf in idfs.items()
        )

    expected = sorted(
        (i for i in range(1, 50, 2) if score(docs[i])), key=lambda i: -score(docs[i])
    )
    ((_, (scores,)),) = index.scores(
        QueryBatch.of(index.terms_of(np.array([0]))), np.arange(50) % 2 == 1
    )
    assert [
        2 * i + 1 for i in np.argsort(-scores, kind="stable") if scores[i]
    ] == expected
    assert scores == pytest.approx([score(doc) for doc in docs[1::2]])


def test_duplicate_documents_are_packed_into_different_sequences(spark, tokenizer_file):
    texts = [f"{word} and {word}" for word in ("cat", "dog", "sun", "sea")] * 3
    pieces = pack_by_retrieval(
        documents(spark, texts, [0, 1, 2, 3] * 3), tokenizer_file, 1, window=16
    ).toPandas()
    assert (
        pieces.groupby("sequence_id").doc_id.apply(sorted).tolist()
        == [[0, 1, 2, 3]] * 3
    )


def test_handles_edge_case_rows(spark, tokenizer_file, encode):
    special_text = "ΟΔΟΣ é ́x it 's<|endoftext|>12\x1c3\x85a\x0bb"
    texts = [
        *EDGE_CASE_TEXTS,
        special_text,
        random_prose(random.Random(0), 60_000),
        "twice",
        "twice",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(6), None, -5, 7, 7]), "place", "range_id", "ids"
    )
    pieces = pack_by_retrieval(docs, tokenizer_file, 1).toPandas()
    reassembled = pieces.sort_values("start").groupby("instance").ids.apply(b"".join)
    assert sorted(reassembled) == sorted(encode(text).tobytes() for text in texts)
    assert (
        get_sequence_lengths(pieces) < 2048
    ).sum() == 1 and pieces.doc_id.isna().any()
    assert [
        row.length
        for row in pack_by_retrieval(
            docs.where("text IS NULL"), tokenizer_file, 1
        ).collect()
    ] == [1]
    assert pack_by_retrieval(docs.limit(0), tokenizer_file, 1).count() == 0


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_by_retrieval(
            documents(spark, ["a"]),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            1,
        )


def test_search_avoids_rdd_api_and_its_extra_python_workers(
    spark, tokenizer_file, monkeypatch
):
    docs = documents(
        spark, [random_prose(random.Random(seed), 200) for seed in range(20)]
    )
    monkeypatch.setattr(
        type(docs),
        "rdd",
        property(lambda _: pytest.fail("RDD jobs have Python workers of their own")),
    )
    assert (
        pack_by_retrieval(docs, tokenizer_file, 1).select("doc_id").distinct().count()
        == 20
    )


def test_fetches_one_merged_ranking_per_seed(spark, tokenizer_file, monkeypatch):
    tables, original_fetch = [], corpus_search.fetched
    monkeypatch.setattr(
        corpus_search,
        "fetched",
        lambda df: tables.append(original_fetch(df)) or tables[-1],
    )
    texts = [random_prose(random.Random(seed), 200) for seed in range(30)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = pack_by_retrieval(
            documents(spark, texts), tokenizer_file, 1, shard_bytes=10_000
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (pieces.instance // 2**32).nunique() > 1 and count_misplaced_pieces(
        pieces, texts, range(30)
    ) == 0
    assert tables and all(
        len(table["query"].unique()) == len(table) for table in tables
    )


def test_prunes_scores_that_cannot_enter_top_k():
    rng = np.random.default_rng(0)
    # Few distinct scores produce many ties. Shards are merged in descending id order, so later shards win those ties.
    scores = rng.integers(-1, 60, (30, 4000)).astype(float)
    doc_ids = np.arange(4000)
    top_k = np.full((30, 20), corpus_search._NO_RANK)
    widths = []
    for shard in np.split(doc_ids, 4)[::-1]:
        candidates = corpus_search._contenders(
            scores[:, shard], shard, top_k.min(axis=1)
        )
        top_k = corpus_search._merge_top_k(top_k, candidates)
        widths.append(candidates.shape[1])
    assert (
        ~np.sort(top_k)[:, ::-1] % 2**32 == np.argsort(-scores, kind="stable")[:, :20]
    ).all()
    assert widths[0] == 1000 and max(widths[1:]) < 100


def test_driver_memory_per_seed_term_is_bounded(spark):
    # Documents 2i and 2i + 1 have identical terms that appear in no other document.
    n_documents, length = 400, 2000
    term_ids = np.arange(n_documents // 2 * length)
    terms = term_ids.reshape(-1, length).repeat(2, axis=0).ravel()
    lengths = np.full(n_documents // 8, length)
    fields = np.column_stack([lengths, 0 * lengths, 0 * lengths])
    corpus_stats = np.full(len(term_ids), 2), term_ids, Bm25(n_documents, length)
    indexes = [
        InvertedIndex(shard_terms, lengths, *corpus_stats)
        for shard_terms in np.split(terms, 8)
    ]
    rows = [
        corpus_search.Shard(index, fields).as_row(shard_id, 2048)
        for shard_id, index in enumerate(indexes)
    ]
    ship_library(spark)
    search = corpus_search.CorpusSearch(
        spark.createDataFrame(pa.Table.from_batches(rows), corpus_search.SHARD_SCHEMA)
    )
    seeds = list(range(0, n_documents, 2))[::-1]
    is_unused = np.arange(n_documents) % 2 == 1
    search.describe(np.array([0]))
    tracemalloc.start()
    try:
        rankings = search.rank(seeds, [()] * len(seeds), is_unused, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [
        next(rankings.of(query, is_unused))[0].number - 1 for query in range(len(seeds))
    ] == seeds
    assert peak_bytes < 12 * len(seeds) * length


@pytest.mark.parametrize(
    ("block_documents", "widths"), [(4096, [150] * 4), (60, [60] * 8 + [30] * 4)]
)
def test_documents_with_similar_vocabulary_are_scored_together_across_shards(
    monkeypatch, block_documents, widths
):
    # Documents alternate between two synthetic languages whose vocabularies overlap slightly.
    rng = np.random.default_rng(0)
    doc_ids = np.arange(300)
    docs = [
        rng.integers(0, 100, rng.integers(60, 400)) + 90 * (doc_id % 2)
        for doc_id in doc_ids
    ]
    lengths = np.array(list(map(len, docs)))
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, docs))))
    fields = np.column_stack([lengths, doc_ids, np.ones(300, int)])
    rows = []
    for shard, ids in enumerate(np.split(doc_ids, 10)):
        terms = np.concatenate([docs[doc_id] for doc_id in ids])
        index = InvertedIndex(
            terms, lengths[ids], doc_freqs, np.arange(190), Bm25(300, lengths.mean())
        )
        rows.append(
            (
                30 * shard,
                corpus_search.Shard(index, fields[ids])
                .as_row(shard, 2048)
                .to_struct_array()[0],
            )
        )
    seeds = doc_ids[::7]
    block_sizes = []
    original = corpus_search._contenders
    terms = pa.Table.from_batches(corpus_search._fetch_document_terms(rows, seeds))[
        "terms"
    ]
    request = SimpleNamespace(
        value=(
            seeds,
            terms,
            np.array([np.arange(len(seeds)), seeds]),
            np.packbits(doc_ids >= 0),
        )
    )
    monkeypatch.setattr(
        corpus_search, "_BLOCK_DOCUMENTS", block_documents, raising=False
    )
    monkeypatch.setattr(
        corpus_search,
        "_contenders",
        lambda *args: block_sizes.append(len(args[1])) or original(*args),
    )

    (result,) = corpus_search._search(rows, request, 300)
    ranked_ids = ~np.sort(result["ranks"].to_pylist())[:, ::-1] % 2**32
    expected = brute_force_bm25_scores([" ".join(map(str, doc)) for doc in docs])[seeds]
    expected[np.arange(len(seeds)), seeds] = -1
    assert (np.sort(ranked_ids) == doc_ids).all()
    assert np.take_along_axis(expected, ranked_ids, axis=1) == pytest.approx(
        -np.sort(-expected)
    )
    assert block_sizes == widths


def test_pruning_packed_documents_shrinks_index_without_changing_output(
    spark, tokenizer_file, monkeypatch
):
    texts = [
        None,
        "",
        *(random_prose(random.Random(seed), 20 + 3 * seed) for seed in range(60)),
    ]
    ids = [None, *range(1, len(texts))]
    docs = documents(spark, texts + texts[::6], ids + ids[::6])
    index_bytes = []
    original_rank = corpus_search.CorpusSearch.rank

    def record_size_and_rank(search, *args):
        index_bytes.append(search._shards.selectExpr("sum(length(content))").first()[0])
        return original_rank(search, *args)

    def pack():
        return Counter(
            pack_by_retrieval(
                docs, tokenizer_file, 1, window=512, shard_bytes=8_000
            ).collect()
        )

    monkeypatch.setattr(corpus_search.CorpusSearch, "rank", record_size_and_rank)
    pieces = pack()
    assert len(set(index_bytes)) > 2 and index_bytes == sorted(
        index_bytes, reverse=True
    )
    monkeypatch.undo()
    monkeypatch.setattr(corpus_search.CorpusSearch, "retain", lambda *_: None)
    assert pieces == pack()


@pytest.mark.parametrize("kept", [[], [7], [0, 3, 4, 19]])
def test_retained_documents_keep_their_terms_and_weights(kept):
    rng = np.random.default_rng(0)
    vocabulary = np.arange(200)
    lengths = np.full(20, 30)
    index = InvertedIndex(
        rng.integers(0, 200, 600),
        lengths,
        rng.integers(1, 90, 200),
        vocabulary,
        Bm25(100, 25.0),
    )
    is_retained = np.isin(np.arange(20), kept)
    terms = index.terms_of(np.arange(20))
    before = index.postings(vocabulary, is_retained)
    index.retain(is_retained)
    after = index.postings(vocabulary, np.ones(20, bool))
    assert after.document.tolist() == [kept[doc_index] for doc_index in before.document]
    assert (after.term.tolist(), after.weight.tolist()) == (
        before.term.tolist(),
        before.weight.tolist(),
    )
    expected = [
        doc_terms.tolist() if doc_id in kept else []
        for doc_id, doc_terms in enumerate(terms)
    ]
    assert [
        doc_terms.tolist() for doc_terms in index.terms_of(np.arange(20))
    ] == expected


def test_search_task_results_are_capped_at_unused_document_count():
    doc_ids, lengths = np.arange(5), np.full(5, 2)
    index = InvertedIndex(
        np.arange(10) % 3, lengths, np.full(3, 3), np.arange(3), Bm25(5, 2.0)
    )
    shard = corpus_search.Shard(
        index, np.column_stack([lengths, doc_ids, np.ones(5, int)])
    )
    rows = [(0, shard.as_row(0, 2048).to_struct_array()[0])]
    terms = pa.Table.from_batches(
        corpus_search._fetch_document_terms(rows, doc_ids[:2])
    )["terms"]
    request = SimpleNamespace(
        value=([0, 1], terms, np.empty((2, 0), int), np.packbits(doc_ids >= 2))
    )
    (result,) = corpus_search._search(rows, request, 100)
    assert [
        sorted(~rank % 2**32 for rank in ranks) for ranks in result["ranks"].to_pylist()
    ] == [[2, 3, 4]] * 2

"""Pack documents into training sequences with their lexical neighbours (after Staniszewski et al., 2023).

Documents are sorted by the MinHash of their words, which co-locates those with words in common, and split into shards
of bounded size. Each shard has a BM25 index, weighted by corpus-wide statistics. Every seed is queried against all
shards, so the cost is O(seeds * documents). The vocabulary is also sharded: it assigns term ids, aggregates document
frequencies, and tokenizes each distinct word in the corpus once.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from loanscope.llm.batches import (
    ROW_BYTES,
    binary_array,
    group_batches_by_key,
    flatten_bytes,
    rechunk_batches,
    lengths_to_offsets,
    expand_ranges,
    utf8,
)
from loanscope.llm.bm25 import Bm25, InvertedIndex
from loanscope.llm.corpus_search import SHARD_SCHEMA, CorpusSearch, Shard
from loanscope.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageBlock,
    filter_by_kind,
    map_blocks,
    hash_to_shard,
    stable_order,
)
from loanscope.llm.staging import ScratchTables, materialized
from loanscope.llm.window_filling import SERIAL_BITS, SequencePacker
from loanscope.llm.words import TokenizedTexts, count_pairs, hash_strings
from loanscope.operators.running import MAX_RANGES, RANGE_ID, with_range_id
from loanscope.session import ship_library
from loanscope.sources.tables import collect_small

SHARD_BYTES = 6 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, instance long, ids binary"

_SAMPLES_PER_RANGE = 32
_MIN_VOCABULARY_SHARDS = 8
_PIECES_AT_ONCE = 1 << 19
_WORDS_PER_BATCH = 512
_SPACING_PROBE = "Two  words,\tit's 42\nÉcu (x) ."


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack the token ids of all documents, each terminated by ``end_id``, into sequences of ``window`` tokens.

    A sequence starts with a seed document, followed by its unused neighbours from the whole corpus, ranked using all of
    the seed's terms. Other documents are used only when no term matches. A document that overflows the window is split,
    and its remainder becomes the next seed. Many sequences are filled concurrently. As documents run out, concurrency
    drops and leftover remainders are assigned like unused documents, so there are at most as many incomplete sequences
    as shards.
    ``tokenizer_file`` must be a ``tokenizers`` file readable on the driver, and must drop whitespace between words.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, the ``ids`` as little-endian unsigned 32-bit integers, and
    ``instance``, a surrogate key for the input row. The result does not depend on partitioning; ties break by position.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Every row is packed,
    including those with a null id. Rows with duplicate ids go into separate sequences as long as the shard has other
    documents left. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer = spark.sparkContext.broadcast(_load_word_tokenizer(tokenizer_file))
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    row_size = F.length("text") + ROW_BYTES
    n_bytes = texts.agg(zeroifnull(F.sum(row_size))).first()[0]

    bounds = _range_bounds(
        texts, row_size / max(n_bytes, 1), min(n_bytes // shard_bytes + 1, MAX_RANGES)
    )
    partitioned = with_range_id(
        texts.withColumn("place", _place()), "place", bounds
    ).repartition(RANGE_ID)
    n_shards = max(n_bytes // SHARD_BYTES, _MIN_VOCABULARY_SHARDS)
    split = partial(_split, max_bytes=2 * shard_bytes, n_shards=n_shards)
    shards = materialized(
        partitioned.sortWithinPartitions(
            RANGE_ID, "place", "doc_id", "text"
        ).mapInArrow(split, MESSAGE_SCHEMA)
    )

    look_up = partial(_look_up_vocabulary, tokenizer=tokenizer)
    entries = materialized(
        map_blocks(look_up, filter_by_kind(shards, "words", "spellings", "totals"))
    )
    totals = map_blocks(
        _sum_totals,
        filter_by_kind(entries, "totals"),
        schema="n_documents long, n_words long",
    ).collect()
    n_documents, n_words = totals[0] if totals else (1, 0)
    bm25 = Bm25(n_documents, n_words / n_documents)
    shard_data = filter_by_kind(shards, "documents", "text", "vocabulary")
    build_index = partial(_index, bm25=bm25, n_shards=n_shards, window=window)
    with ScratchTables(spark, "packing") as scratch:
        save = partial(scratch.save, "indexes")
        indexes = save(
            map_blocks(
                build_index,
                shard_data,
                filter_by_kind(entries, "entries", "terms"),
                schema=SHARD_SCHEMA,
            )
        )
        pieces = list(_assign_pieces(spark, CorpusSearch(indexes, save), window))
    return map_blocks(
        partial(_pack, end_id=end_id),
        shard_data,
        filter_by_kind(entries, "entries", "ids"),
        *pieces,
        schema=PIECE_SCHEMA,
    )


def _assign_pieces(
    spark: SparkSession, search: CorpusSearch, window: int
) -> Iterator[DataFrame]:
    """Yield checkpointed messages that assign each shard's document pieces to sequence positions."""

    def flush(sender: int, passes: list[np.ndarray]) -> DataFrame:
        doc_numbers, *placements = np.concatenate(passes).T
        messages = MessageBlock(sender).send(
            "pieces", *search.locate(doc_numbers), *placements
        )
        return materialized(
            spark.createDataFrame(pa.Table.from_batches([messages]), MESSAGE_SCHEMA)
        )

    buffer, sender_ids = [], count()
    for pieces in SequencePacker(search, window).passes():
        buffer.append(pieces)
        if sum(map(len, buffer)) >= _PIECES_AT_ONCE:
            yield flush(next(sender_ids), buffer)
            buffer = []
    if buffer:
        yield flush(next(sender_ids), buffer)


def _load_word_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = _SPACING_PROBE, *_SPACING_PROBE.split()
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in probes
    )
    if full_text_ids != list(chain(*per_word_ids)):
        raise ValueError(
            f"the tokenizer in {path} encodes white space, so its words cannot be encoded one by one"
        )
    return tokenizer


def _place() -> Column:
    """Return the sort key: the word MinHash, salted with a row hash so that ties can be split across ranges."""
    min_hash = array_min(
        transform(F.split(col("text").cast("string"), " "), lambda word: F.hash(word))
    )
    return min_hash + pmod(xxhash64("doc_id", "text"), lit(1 << 20)) / (1 << 20)


def _range_bounds(
    texts: DataFrame, size_fraction: Column, n_ranges: int
) -> list[float]:
    """Estimate, from a bounded sample, the sort keys that split the corpus into ranges of roughly equal byte size."""
    uniform = shiftrightunsigned(xxhash64("text", "doc_id"), 11) / float(1 << 53)
    sample = (
        texts.filter(uniform < size_fraction * (n_ranges * _SAMPLES_PER_RANGE))
        .select(_place().alias("place"))
        .distinct()
    )
    sort_keys = (
        np.sort(collect_small(sample)["place"].to_numpy()) if n_ranges > 1 else []
    )
    boundary_idx = np.arange(1, n_ranges) * len(sort_keys) // n_ranges
    return (
        np.unique(sort_keys[boundary_idx]).tolist()
        if len(sort_keys)
        else [float(1 << 32)]
    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    """Convert words to dictionary-encoded index terms by trimming punctuation and lowercasing ASCII letters."""
    return pc.ascii_lower(pc.ascii_trim(words, string.punctuation)).dictionary_encode()


def _split(
    batches: Iterator[pa.RecordBatch], max_bytes: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for range_id, range_batches in group_batches_by_key(batches, RANGE_ID):
        for chunk_idx, rows in enumerate(
            rechunk_batches(range_batches, "text", max_bytes)
        ):
            shard = MessageBlock(chunk_idx * MAX_RANGES + range_id)
            words = TokenizedTexts.of(rows["text"])
            terms = _normalize_terms(words.vocabulary)
            word_to_term = terms.indices.to_numpy()
            # Attach each term's document frequency in this shard to just one surface form, to avoid double counting.
            doc_freqs = np.zeros(len(word_to_term), np.int64)
            term_to_word = np.empty(len(terms.dictionary), np.int64)
            term_to_word[word_to_term] = np.arange(len(word_to_term))
            doc_freqs[term_to_word] = np.bincount(
                count_pairs(word_to_term[words.ids], words.text_of)[0]
            )

            vocab_shards = hash_to_shard(hash_strings(terms.dictionary), n_shards)[
                word_to_term
            ]
            word_bytes, offsets = flatten_bytes(words.vocabulary)
            doc_ids = np.asarray(rows["doc_id"].fill_null(0))
            has_id = np.asarray(rows["doc_id"].is_valid())
            yield shard.keep("documents", doc_ids, has_id, words.counts)
            yield shard.keep("text", words.ids)
            yield shard.keep("vocabulary", word_to_term, vocab_shards)
            yield shard.send("words", vocab_shards, np.diff(offsets), doc_freqs)
            yield shard.send(
                "spellings", np.repeat(vocab_shards, np.diff(offsets)), word_bytes
            )
            yield shard.send(
                "totals",
                *np.array([[shard.number % n_shards], [len(rows)], [len(words.ids)]]),
            )


def _look_up_vocabulary(
    vocabulary: MessageBlock, tokenizer: Broadcast[Tokenizer]
) -> Iterator[pa.RecordBatch]:
    lengths, doc_freqs = vocabulary.columns("words", 2)
    words = binary_array(
        vocabulary.column("spellings").astype(np.uint8), lengths_to_offsets(lengths)
    ).dictionary_encode()
    word_idx = words.indices.to_numpy()
    requesters = vocabulary.senders("words")
    term_idx = _normalize_terms(words.dictionary.view(pa.string())).indices.to_numpy()[
        word_idx
    ]

    n_ids, ids = _encode_words(tokenizer.value, words.dictionary)
    yield vocabulary.send("entries", requesters, n_ids[word_idx])
    yield vocabulary.send(
        "terms",
        requesters,
        term_idx,
        np.bincount(term_idx, doc_freqs).astype(np.int64)[term_idx],
    )
    yield vocabulary.send(
        "ids",
        np.repeat(requesters, n_ids[word_idx]),
        ids[expand_ranges(lengths_to_offsets(n_ids)[word_idx], n_ids[word_idx])],
    )
    yield vocabulary.send(
        "totals",
        np.array([0]),
        *vocabulary.columns("totals", 2).sum(axis=1, keepdims=True),
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token count and the flattened token ids. Batches are small, as each encoding takes about 1 KB."""
    # A task has one core, but by default the tokenizer starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    n_ids, ids = array("q"), array("q")
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)
        decoded = [word.decode(errors="replace") for word in batch]
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False):
            n_ids.append(len(encoding))
            ids.fromlist(encoding.ids)
    return np.array(n_ids), np.array(ids)


def _sum_totals(block: MessageBlock) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        list(block.columns("totals", 2).sum(axis=1, keepdims=True)),
        ["n_documents", "n_words"],
    )


def _index(
    shard: MessageBlock, bm25: Bm25, n_shards: int, window: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, has_id, n_words = shard.columns("documents", 3)
    words, (word_to_term, vocab_shards) = shard.column("text"), shard.columns(
        "vocabulary", 2
    )
    (n_ids,), (local_term_ids, doc_freqs) = shard.answers(
        "entries", 1, vocab_shards
    ), shard.answers("terms", 2, vocab_shards)
    term_ids, term_doc_freqs = np.zeros((2, len(word_to_term)), np.int64)
    term_ids[word_to_term], term_doc_freqs[word_to_term] = (
        local_term_ids * n_shards + vocab_shards,
        doc_freqs,
    )
    index = InvertedIndex(word_to_term[words], n_words, term_doc_freqs, term_ids, bm25)
    doc_lengths = (
        np.diff(lengths_to_offsets(n_ids[words])[lengths_to_offsets(n_words)]) + 1
    )
    yield Shard(index, np.column_stack([doc_lengths, doc_ids, has_id])).as_row(
        shard.number, window
    )


def _pack(shard: MessageBlock, end_id: int) -> Iterator[pa.RecordBatch]:
    doc_ids, has_id, n_words = shard.columns("documents", 3)
    words, (_, vocab_shards) = shard.column("text"), shard.columns("vocabulary", 2)
    word_to_entry = np.argsort(stable_order(vocab_shards))
    n_ids = shard.column("entries")

    # Treat the end-of-document marker as an extra word with a single token id.
    vocab_token_ids = np.append(shard.column("ids"), end_id).astype("<u4")
    n_ids = np.append(n_ids, 1)
    words = np.insert(
        word_to_entry[words], lengths_to_offsets(n_words)[1:], len(word_to_entry)
    )
    ids = vocab_token_ids[expand_ranges(lengths_to_offsets(n_ids)[words], n_ids[words])]
    doc_lengths = np.add.reduceat(n_ids[words], lengths_to_offsets(n_words + 1)[:-1])

    doc_idx, start, length, sequence_id, offset = np.ascontiguousarray(
        shard.columns("pieces", 5)
    )
    piece_offsets = lengths_to_offsets(length)
    packed = ids[
        expand_ranges(lengths_to_offsets(doc_lengths)[doc_idx] + start, length)
    ]
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[doc_idx], mask=has_id[doc_idx] == 0),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "instance": (shard.number << SERIAL_BITS) + doc_idx,
            "ids": binary_array(packed.view(np.uint8), packed.itemsize * piece_offsets),
        }
    )

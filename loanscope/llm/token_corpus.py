"""A corpus encoded as chunks of token ids. The vocabulary has no size limit and stays sharded."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, zeroifnull

from loanscope.llm.batches import rechunk_batches, lengths_to_offsets, utf8
from loanscope.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageBlock,
    filter_by_kind,
    map_blocks,
    hash_to_shard,
)
from loanscope.llm.staging import ScratchTables
from loanscope.llm.words import TokenizedTexts
from loanscope.session import ship_library

UNKNOWN, END, FIRST_WORD = 0, 1, 2
BLOCK_BYTES = 6 << 20
MIN_SHARDS = 8

DOCUMENT_STATS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
)


@dataclass(frozen=True)
class TokenCorpus:
    """A corpus stored as two messages per chunk: ``tokens`` and ``documents`` (statistics). Odd chunks are held out."""

    parcels: DataFrame
    n_shards: int
    n_training_tokens: int
    n_distinct_tokens: int

    @property
    def training_tokens(self) -> DataFrame:
        return filter_by_kind(self.parcels, "tokens").filter("block % 2 = 0")

    @classmethod
    def encode(
        cls, docs: DataFrame, held_out: Column, scratch: ScratchTables
    ) -> TokenCorpus:
        """Encode texts as token ids, giving lower ids to frequent training words.

        Out-of-vocabulary words map to ``UNKNOWN``, and ``END`` is appended to each text.
        """
        spark = docs.sparkSession
        ship_library(spark)
        is_held_out = coalesce(held_out, lit(False)).alias("held_out")
        texts = docs.select(
            col("doc_id").cast("long"), is_held_out, utf8("text").alias("text")
        )
        n_bytes, n_ends = texts.agg(
            zeroifnull(F.sum(length("text"))), count_if(~col("held_out"))
        ).first()
        n_shards = max(n_bytes // BLOCK_BYTES, MIN_SHARDS)

        with ScratchTables(spark, "vocabulary") as vocab_scratch:
            chunks = vocab_scratch.save(
                "chunks",
                texts.mapInArrow(partial(_split, n_shards=n_shards), MESSAGE_SCHEMA),
                "kind",
            )
            words = vocab_scratch.save(
                "words",
                map_blocks(
                    partial(_assign_token_ids, n_shards=n_shards),
                    filter_by_kind(chunks, "words"),
                ),
                "kind",
            )
            totals = map_blocks(
                _sum_totals,
                filter_by_kind(words, "totals"),
                schema="n_words long, n_distinct long",
            ).collect()
            n_words, n_distinct = totals[0] if totals else (0, 0)
            n_tokens, n_distinct = n_words + n_ends, n_distinct + (n_ends > 0)
            remap_fn = partial(
                _remap_token_ids,
                n_ends=n_ends,
                base_total=n_tokens + 0.5 * (n_distinct + 1),
            )
            messages = map_blocks(
                remap_fn,
                filter_by_kind(chunks, "documents", "tokens", "asked"),
                filter_by_kind(words, "ids"),
            )
            return cls(
                scratch.save("corpus", messages, "kind"), n_shards, n_tokens, n_distinct
            )


def document_stats(chunk: MessageBlock) -> dict[str, np.ndarray | pa.Array]:
    """Return the ``DOCUMENT_STATS_SCHEMA`` columns from a chunk's ``documents`` message."""
    doc_id, has_id, held_out, n_tokens, n_known, base_score = chunk.columns(
        "documents", 6
    )
    return {
        "doc_id": pa.array(doc_id, mask=has_id == 0),
        "held_out": held_out > 0,
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_score.view(np.float64),
    }


def n_grams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token as ``order`` columns, left-padded with ``END`` at the start of a text."""
    columns = [tokens]
    for lag in range(1, order):
        lagged = np.roll(tokens, lag)
        columns.insert(
            0, lagged if lag == 1 else np.where(columns[0] == END, END, lagged)
        )
    return columns if order else []


def _split(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(rechunk_batches(batches, "text", BLOCK_BYTES)):
        chunk = MessageBlock(TaskContext.get().partitionId() << 24 | batch_index)
        words = TokenizedTexts.of(batch["text"], lower=True)
        held_out = np.asarray(batch["held_out"])
        counts = np.bincount(
            words.ids[~held_out[words.text_of]], minlength=len(words.vocabulary)
        )
        shards = hash_to_shard(words.hashes, n_shards)
        doc_ids = np.asarray(batch["doc_id"].fill_null(0))
        has_id = np.asarray(batch["doc_id"].is_valid())
        yield chunk.keep("documents", doc_ids, has_id, held_out, words.counts)
        yield chunk.keep("tokens", words.ids)
        yield chunk.keep("asked", shards)
        yield chunk.send("words", shards, words.hashes, counts)


def _assign_token_ids(shard: MessageBlock, n_shards: int) -> Iterator[pa.RecordBatch]:
    hashes, counts = shard.columns("words", 2)
    inverse = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(inverse, counts).astype(np.int64)
    ranks = np.argsort(np.argsort(-totals, kind="stable"))
    ids = np.where(totals > 0, FIRST_WORD + ranks * n_shards + shard.number, UNKNOWN)
    yield shard.send("ids", shard.senders("words"), ids[inverse], totals[inverse])
    yield shard.send(
        "totals", *np.array([[0], [totals.sum()], [np.count_nonzero(totals)]])
    )


def _sum_totals(block: MessageBlock) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        list(block.columns("totals", 2).sum(axis=1, keepdims=True)),
        ["n_words", "n_distinct"],
    )


def _remap_token_ids(
    chunk: MessageBlock, n_ends: int, base_total: float
) -> Iterator[pa.RecordBatch]:
    doc_id, has_id, held_out, n_words = chunk.columns("documents", 4)
    global_ids, counts = chunk.answers("ids", 2, chunk.column("asked"))
    local_ids = np.insert(
        chunk.column("tokens"), lengths_to_offsets(n_words)[1:], len(global_ids)
    )
    global_ids = np.append(global_ids, END)
    counts = np.append(counts, n_ends)

    starts = lengths_to_offsets(n_words + 1)[:-1]
    n_known = np.add.reduceat((counts > 0)[local_ids], starts, dtype=np.int64)
    base_score = np.add.reduceat(
        np.log10((counts + 0.5) / base_total)[local_ids], starts
    )
    stats = np.array(
        [doc_id, has_id, held_out, n_words + 1, n_known, base_score.view(np.int64)]
    )
    for split in np.unique(held_out):
        split_block = MessageBlock(2 * chunk.number + split)
        in_split = held_out == split
        yield split_block.keep("documents", *stats[:, in_split])
        yield split_block.keep(
            "tokens", global_ids[local_ids[in_split.repeat(n_words + 1)]]
        )

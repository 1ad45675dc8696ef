"""Document scoring with a hierarchical Pitman-Yor language model (Teh, ACL 2006), fitted on all training text.

In the Chinese restaurant process, each context is a restaurant whose dishes are the words that follow it. Each table
adds one customer to the parent restaurant, the context without its first word; the empty context backs off to the
uniform distribution.

Level n holds the n-grams, hash-partitioned so that frequent words and contexts do not cause skew. An n-gram is both a
dish in the restaurant of its first n - 1 words and a restaurant for level n + 1. A Gibbs sweep propagates new-table
weights (``offers`` messages) from level 0 up, then resamples the levels from the top down, each sending its customer
and table counts (``tallies`` messages) to the level below. As in other distributed samplers, the restaurants of a level
are resampled in parallel, conditioned on their parents' state from the previous sweep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanscope.llm.batches import lengths_to_offsets
from loanscope.llm.parcels import (
    MessageBlock,
    invert_permutation,
    filter_by_kind,
    map_blocks,
    map_messages,
    hash_to_shard,
    stable_order,
)
from loanscope.llm.seating import PitmanYorPrior
from loanscope.llm.staging import ScratchTables, materialized
from loanscope.llm.token_corpus import (
    DOCUMENT_STATS_SCHEMA,
    END,
    TokenCorpus,
    document_stats,
    n_grams,
)
from loanscope.llm.words import hash_columns

_DROPPED_BITS = 10


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 1,
    n_samples: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Fit an n-gram model on the rows that are not ``held_out``, and score every row with it.

    Tokens are the ASCII-lowercased words of ``text``, followed by an end token. The Markov chain is initialized with one
    table per dish. After ``burn_in`` sweeps, each token's probability is averaged over ``n_samples`` further sweeps.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 probability under a unigram model with add-0.5 smoothing), ``score`` (under the fitted model) and
    ``perplexity``. All out-of-vocabulary words share one extra vocabulary entry. Results do not depend on partitioning.

    A null or empty text yields only the end token, and long texts are not truncated. A null ``held_out`` is treated as
    false. Every row is counted and returned, including duplicates and rows with a null id; other columns are ignored.
    Without training rows every score is 0, and empty input gives empty output.
    """
    if order < 1 or n_samples < 1:
        raise ValueError("order and n_samples must be at least 1")
    with ScratchTables(docs.sparkSession, "language-model") as scratch:
        corpus = TokenCorpus.encode(docs, held_out, scratch)
        model = _HierarchicalPitmanYor(
            order, prior, corpus.n_shards, corpus.n_distinct_tokens + 1, n_samples, seed
        )
        tokens = filter_by_kind(corpus.parcels, "tokens")
        responses = []
        for level, level_df in _fit(
            model, corpus.training_tokens, burn_in, scratch
        ).items():
            requests = map_messages(partial(model.ask, level), tokens)
            responses.append(
                scratch.save(
                    f"answers-{level}",
                    map_blocks(partial(model.answer, level), level_df, requests),
                )
            )
        inputs = filter_by_kind(corpus.parcels, "documents", "tokens"), *responses
        scored = materialized(
            map_blocks(
                model.score, *inputs, schema=f"{DOCUMENT_STATS_SCHEMA}, score double"
            )
        )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(corpus.n_training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _fit(
    model: _HierarchicalPitmanYor,
    train_df: DataFrame,
    burn_in: int,
    scratch: ScratchTables,
) -> dict[int, DataFrame]:
    """Run the Gibbs sampler and return each level's n-grams and sampled counts, saved in ``scratch``."""
    with ScratchTables(train_df.sparkSession, "gibbs") as gibbs_scratch:
        levels, ngrams = {}, map_messages(model.count, train_df)
        for level in range(model.order, -1, -1):
            levels[level] = gibbs_scratch.save(
                f"level-{level}",
                map_blocks(partial(model.index, level), ngrams),
                "kind",
            )
            ngrams = filter_by_kind(levels[level], "grams")
        layout = {
            level: filter_by_kind(df, "counts", "routes", "links", "lower")
            for level, df in levels.items()
        }
        outputs = {
            level: [filter_by_kind(df, "entries")] for level, df in levels.items()
        }

        state: dict[int, DataFrame] = {}

        def get_inputs(level: int, weights: dict[int, DataFrame]) -> list[DataFrame]:
            child_counts = (
                [filter_by_kind(state[level + 1], "tallies")]
                if level < model.order
                else []
            )
            return [
                layout[level],
                *child_counts,
                *([weights[level - 1]] if level - 1 in weights else []),
            ]

        for sweep in range(burn_in + model.n_samples + 1):
            weights: dict[int, DataFrame] = {}
            for level in range(model.order if sweep else 0):
                seating = [filter_by_kind(state[level], "seats")] if level else []
                weights[level] = map_blocks(
                    partial(model.offer, level, sweep),
                    *get_inputs(level, weights),
                    *seating,
                )
            sample = max(sweep - burn_in - 1, 0)
            for level in range(model.order, -1, -1):
                resampled = map_blocks(
                    partial(model.seat, level, sweep), *get_inputs(level, weights)
                )
                state[level] = (
                    gibbs_scratch.save(f"seats-{level}-{sample}", resampled, "kind")
                    if level
                    else resampled
                )
                if sweep > burn_in:
                    outputs[level].append(
                        filter_by_kind(state[level], "seats").withColumn(
                            "kind", lit(f"sample-{sample}")
                        )
                    )
        return {
            level: scratch.save(
                f"model-{level}", reduce(DataFrame.unionByName, outputs[level])
            )
            for level in outputs
        }


@dataclass(frozen=True)
class _HierarchicalPitmanYor:
    """Training and scoring steps, each applied to one corpus chunk or one shard of a level."""

    order: int
    restaurant: PitmanYorPrior
    n_shards: int
    vocabulary_size: int
    n_samples: int
    seed: int

    def count(self, chunk: MessageBlock) -> Iterator[pa.RecordBatch]:
        tokens = chunk.column("tokens")
        keys, ngrams, inverse = _deduplicate_ngrams(
            n_grams(tokens, self.order), len(tokens)
        )
        yield chunk.send(
            "grams", hash_to_shard(keys, self.n_shards), *ngrams, np.bincount(inverse)
        )

    def index(self, level: int, shard: MessageBlock) -> Iterator[pa.RecordBatch]:
        """Store the shard's n-grams with routing indices to the adjacent levels, so that sweeps need not shuffle keys.

        A top-level dish with one customer always has exactly one table, so its counts are sent only once, here.
        """
        received = shard.columns("grams", level + (1 if level == self.order else 3))
        keys, ngrams, entry_idx = _deduplicate_ngrams(
            list(received[:level]), received.shape[1], in_order=True
        )
        counts = _sum_by_index(entry_idx, received[level])
        yield shard.keep("entries", *ngrams, counts)
        if level == self.order:
            is_sampled = counts > 1
            yield shard.keep("counts", counts[is_sampled])
        else:
            is_sampled, (context_counts, is_linked) = (
                np.ones(len(keys), bool),
                received[-2:],
            )
            yield shard.keep("counts", counts, _sum_by_index(entry_idx, context_counts))
            yield shard.keep("routes", entry_idx[is_linked > 0])
        if not level:
            return

        prefixes_and_suffixes = [
            np.concatenate(pair) for pair in zip(ngrams[:-1], ngrams[1:], strict=True)
        ]
        lower_keys, lower_ngrams, lower_idx = _deduplicate_ngrams(
            prefixes_and_suffixes, 2 * len(keys)
        )
        lower_shards = hash_to_shard(lower_keys, self.n_shards)
        links = lower_idx.reshape(2, -1)
        is_linked = (
            np.bincount(links[:, is_sampled].ravel(), minlength=len(lower_shards)) > 0
        )
        send_order = stable_order(lower_shards[is_linked])
        yield shard.keep(
            "links",
            *invert_permutation(send_order)[
                np.cumsum(is_linked)[links[:, is_sampled]] - 1
            ],
        )
        yield shard.keep("lower", lower_shards[is_linked][send_order])
        context_counts, dish_counts = (
            np.bincount(idx[~is_sampled], minlength=len(lower_shards)) for idx in links
        )
        yield shard.send(
            "grams", lower_shards, *lower_ngrams, dish_counts, context_counts, is_linked
        )

    def offer(
        self, level: int, sweep: int, shard: MessageBlock
    ) -> Iterator[pa.RecordBatch]:
        if level:
            customers, tables, total_customers, total_tables = shard.columns("seats", 4)
            context, dish = shard.columns("links", 2)
            lower_probs, _, lower_customers, lower_tables = shard.columns("offers", 4)
            probs = self.restaurant.predict(
                customers,
                tables,
                lower_customers[context],
                lower_tables[context],
                _dequantize(lower_probs)[dish],
            )
        else:
            _, total_customers, total_tables = self._tallied(level, shard)
            probs = np.array([1 / self.vocabulary_size])
        table_weights = self.restaurant.draw_opening(
            total_tables, self._random(0, level, sweep, shard)
        )
        entry_idx = shard.column("routes")
        payload = [
            _quantize(probs),
            _quantize(table_weights),
            total_customers,
            total_tables,
        ][: self._width(level + 1)]
        yield shard.send(
            "offers",
            shard.senders("tallies"),
            *(column[entry_idx] for column in payload),
        )

    def seat(
        self, level: int, sweep: int, shard: MessageBlock
    ) -> Iterator[pa.RecordBatch]:
        customers, *context_totals = self._tallied(level, shard)
        context, dish = shard.columns("links", 2)
        if level and sweep:
            probs, table_weights = map(
                _dequantize, shard.columns("offers", self._width(level))[:2]
            )
            weights = table_weights[context] * probs[dish]
            tables = self.restaurant.draw_tables(
                customers, weights, self._random(1, level, sweep, shard)
            )
        else:
            tables = np.minimum(customers, 1)
        yield shard.keep("seats", customers, tables, *context_totals)
        if level:
            lower_shards = shard.column("lower")
            updates = (dish, tables), (context, customers), (context, tables)
            yield shard.send(
                "tallies",
                lower_shards,
                *(
                    _sum_by_index(idx, counts, len(lower_shards))
                    for idx, counts in updates
                ),
            )

    def ask(self, level: int, chunk: MessageBlock) -> Iterator[pa.RecordBatch]:
        tokens = _append_empty_text(chunk.column("tokens"))
        keys, ngrams, _ = _deduplicate_ngrams(n_grams(tokens, level), len(tokens))
        yield chunk.send("questions", hash_to_shard(keys, self.n_shards), *ngrams)

    def answer(self, level: int, shard: MessageBlock) -> Iterator[pa.RecordBatch]:
        (*ngrams, counts), requesters = shard.columns(
            "entries", level + 1
        ), shard.senders("questions")
        lookup_keys = hash_columns(shard.columns("questions", level), len(requesters))
        # An unknown n-gram gets index -1, which selects the zero appended to each column.
        entry_idx = pd.Index(hash_columns(ngrams, len(counts))).get_indexer(lookup_keys)
        if level == self.order:
            customers = np.append(counts, 0)[entry_idx]
            yield shard.send("customers", requesters, customers)
            requesters, entry_idx = (
                requesters[customers > 1],
                np.cumsum(counts > 1)[entry_idx[customers > 1]] - 1,
            )
        for sample in range(self.n_samples):
            seating = shard.columns(f"sample-{sample}", self._width(level))[
                1 if level == self.order else 0 :
            ]
            yield shard.send(
                f"answers-{level}-{sample}",
                requesters,
                *(np.append(column, 0)[entry_idx] for column in seating),
            )

    def score(self, chunk: MessageBlock) -> Iterator[pa.RecordBatch]:
        """Score the chunk's documents, computing each distinct n-gram's probability per level and sample."""
        tokens = _append_empty_text(chunk.column("tokens"))
        stats = document_stats(chunk)
        starts = lengths_to_offsets(stats["n_tokens"])[:-1]
        entry_idx = np.zeros(len(tokens), np.int64)
        uniform = np.array([1 / self.vocabulary_size])
        samples = [
            (uniform, *self._answered(0, sample, chunk)[2:])
            for sample in range(self.n_samples)
        ]
        for level in range(1, self.order + 1):
            keys, (positions,), inverse = _deduplicate_ngrams(
                n_grams(tokens, level), len(tokens), [np.arange(len(tokens))]
            )
            response_order = stable_order(hash_to_shard(keys, self.n_shards))
            previous_idx = np.roll(entry_idx, 1)
            previous_idx[starts] = previous_idx[-1] = entry_idx[-1]
            dish = entry_idx[positions[response_order]]
            context = previous_idx[positions[response_order]]
            entry_idx = invert_permutation(response_order)[inverse]
            for sample, (lower_probs, total_customers, total_tables) in enumerate(
                samples
            ):
                customers, tables, *context_totals = self._answered(
                    level, sample, chunk
                )
                probs = self.restaurant.predict(
                    customers,
                    tables,
                    total_customers[context],
                    total_tables[context],
                    lower_probs[dish],
                )
                samples[sample] = probs, *context_totals
        log_probs = np.log10(sum(probs for (probs,) in samples) / self.n_samples)
        yield pa.record_batch(
            {**stats, "score": np.add.reduceat(log_probs[entry_idx[:-1]], starts)}
        )

    def _answered(
        self, level: int, sample: int, chunk: MessageBlock
    ) -> Sequence[np.ndarray]:
        if level < self.order:
            return chunk.columns(f"answers-{level}-{sample}", 4)
        tables = (customers := chunk.column("customers")).copy()
        tables[customers > 1] = chunk.column(f"answers-{level}-{sample}")
        return customers, tables

    def _tallied(self, level: int, shard: MessageBlock) -> list[np.ndarray]:
        """Return each n-gram's customer count and, below the top level, its total customers and tables as a context."""
        if level == self.order:
            return [shard.column("counts")]
        entry_idx, (dish_counts, context_counts) = shard.column(
            "routes"
        ), shard.columns("counts", 2)
        parts = zip(
            (dish_counts, context_counts, context_counts),
            shard.columns("tallies", 3),
            strict=True,
        )
        return [
            fixed + _sum_by_index(entry_idx, sampled, len(fixed))
            for fixed, sampled in parts
        ]

    def _width(self, level: int) -> int:
        """Return the column count of a level's ``seats`` and incoming ``offers``. The top level has no context totals."""
        return 2 if level == self.order else 4

    def _random(
        self, step: int, level: int, sweep: int, shard: MessageBlock
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, step, level, sweep, shard.number])


def _append_empty_text(tokens: np.ndarray) -> np.ndarray:
    """Append an empty text, whose n-grams provide the contexts for the first token of every text."""
    return np.append(tokens, END)


def _deduplicate_ngrams(
    ngrams: Sequence[np.ndarray],
    n_rows: int,
    payload: Sequence[np.ndarray] = (),
    in_order: bool = False,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the distinct rows' hashes, their ``payload`` columns (``ngrams`` by default), and the inverse indices."""
    if not ngrams:
        return hash_columns([], min(n_rows, 1)), [], np.zeros(n_rows, np.int64)
    inverse, keys = pd.factorize(hash_columns(ngrams, n_rows), sort=in_order)
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(n_rows)
    return keys, [column[unique_idx] for column in payload or ngrams], inverse


def _sum_by_index(
    index: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(index, values, min_length).astype(np.int64)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Quantize positive floats to three-byte integers. Keeps about four significant digits, ample for table weights."""
    return values.astype(np.float32).view(np.uint32) >> _DROPPED_BITS


def _dequantize(bits: np.ndarray) -> np.ndarray:
    return (bits << _DROPPED_BITS).astype(np.uint32).view(np.float32).astype(np.float64)

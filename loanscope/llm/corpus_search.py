"""Exact BM25 search over a sharded corpus: broadcast the queries, search every shard, and merge the top-k results."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    reverse,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from loanscope.llm.batches import list_array, lengths_to_offsets, expand_ranges
from loanscope.llm.bm25 import InvertedIndex, Postings, QueryBatch, Scorer
from loanscope.llm.staging import fetched, materialized
from loanscope.llm.term_families import TermFamilies

SHARD_SCHEMA = (
    "shard long, n_documents long, supply long, documents array<long>, content binary"
)

# A rank packs the float32 score and the document number into one int64. The number is inverted so the lowest wins ties.
_DOC_NUMBER_BITS = 32
_MAX_DOC_NUMBER = (1 << _DOC_NUMBER_BITS) - 1
_NO_RANK = np.iinfo(np.int64).min
_MERGED_AT_ONCE = 16
# Spark sorts arrays with nullable elements as boxed objects, which is far slower than sorting primitives.
_RANKINGS_SCHEMA = (
    StructType()
    .add("query", LongType())
    .add("ranks", ArrayType(LongType(), containsNull=False))
)
# Gathering one score by index costs about as much as ranking this many in the dense matrix.
_RANKS_PER_PICK = 4
# Each block requires a pass over all query terms, so buffer documents across shards until either limit is reached.
_BLOCK_DOCUMENTS = 1 << 12
_BLOCK_POSTINGS = 1 << 20

_ShardIterator = Iterator[tuple[int, pa.StructScalar]]


class Document(NamedTuple):
    """Metadata for a corpus row: its global position across shards, token count, and optional id."""

    number: int
    size: int
    doc_id: int
    has_id: int


@dataclass
class Shard:
    """An inverted index over part of the corpus, with a (size, doc_id, has_id) row per document."""

    index: InvertedIndex
    documents: np.ndarray

    def as_row(self, shard_id: int, window: int) -> pa.RecordBatch:
        """Serialize to a ``SHARD_SCHEMA`` row. ``supply`` is the token count, capped at ``window`` per document."""
        n_tokens = int(np.minimum(self.documents[:, 0], window).sum())
        columns = (
            [shard_id],
            [len(self.documents)],
            [n_tokens],
            [self.documents.ravel()],
            [pickle.dumps(self.index)],
        )
        return pa.record_batch(
            list(columns), ["shard", "n_documents", "supply", "documents", "content"]
        )


class Rankings:
    """The top-k ranks per query, with the ``Document`` fields of the ranked documents sorted by document number."""

    def __init__(self, ranks: dict[int, np.ndarray], documents: np.ndarray):
        self._ranks = ranks
        self._documents = np.asfortranarray(documents)

    def of(self, query: int, is_unused: np.ndarray) -> Iterator[tuple[Document, bool]]:
        """Yield the query's unused documents, best first, each with a flag for whether the query demotes its id."""
        ranks = np.sort(self._ranks[query])[::-1]
        for rank in ranks[is_unused[~ranks & _MAX_DOC_NUMBER]]:
            row = self._documents[:, 0].searchsorted(~rank & _MAX_DOC_NUMBER)
            yield Document(*self._documents[row].tolist()), rank < 0


class CorpusSearch:
    """Searches a persisted ``SHARD_SCHEMA`` table. Documents are numbered consecutively in ascending shard order."""

    def __init__(
        self, shards: DataFrame, store: Callable[[DataFrame], DataFrame] = materialized
    ):
        """``store`` persists the pruned shard table that replaces the current one after ``retain``."""
        stats = sorted(shards.select("shard", "n_documents", "supply").collect())
        *offsets, self.n_documents = lengths_to_offsets(
            np.array([row.n_documents for row in stats], np.int64)
        ).tolist()
        if self.n_documents > _MAX_DOC_NUMBER:
            raise ValueError(
                f"{self.n_documents} documents cannot be numbered in {_DOC_NUMBER_BITS} bits"
            )
        self.n_shards = len(stats)
        self.supply = sum(row.supply for row in stats)
        self._numbers = np.array([row.shard for row in stats])
        self._firsts = np.array(offsets)
        self._context = shards.sparkSession.sparkContext
        self._n_tasks = min(2 * self._context.defaultParallelism, max(self.n_shards, 1))
        self._shards = shards.coalesce(self._n_tasks)
        self._store = store

    def retain(self, keep_mask: np.ndarray) -> None:
        """Prune the index to ``keep_mask``. Pruned documents can no longer be seeds or be marked as unused."""
        with self._shared(np.packbits(keep_mask)) as request:
            pruned = self._scan(
                partial(_prune_shards, request=request),
                SHARD_SCHEMA,
                "supply",
                "documents",
                "content",
            )
            self._shards = self._store(pruned).coalesce(self._n_tasks)

    def locate(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id and shard-local index for each document number."""
        shard_idx = self._firsts.searchsorted(numbers, "right") - 1
        return self._numbers[shard_idx], numbers - self._firsts[shard_idx]

    def describe(self, numbers: np.ndarray) -> list[Document]:
        """Return a ``Document`` for each of ``numbers``, which must be in ascending order."""
        return [Document(*row) for row in self._fields(numbers).tolist()]

    def rank(
        self,
        seeds: list[int],
        demoted_ids: list[Collection[int]],
        is_unused: np.ndarray,
        depth: int,
    ) -> Rankings:
        """Return the top ``depth`` unused documents for each seed document, using all of its terms as the query.

        Ties are broken by document number, so non-matching documents follow the matches in that order. Documents in a
        seed's ``demoted_ids`` rank last. The driver forwards terms still serialized and reads the rankings in place.
        """
        fetch_terms = partial(_fetch_document_terms, numbers=np.unique(seeds))
        terms = self._scan(fetch_terms, "terms binary", "content").toArrow()["terms"]
        pairs = np.array(
            [
                (query, doc_id)
                for query, ids in enumerate(demoted_ids)
                for doc_id in ids
            ],
            np.int64,
        )
        with self._shared(
            (seeds, terms, pairs.reshape(-1, 2).T, np.packbits(is_unused))
        ) as request:
            search = partial(_search, request=request, depth=depth)
            task_rankings = self._scan(search, _RANKINGS_SCHEMA, "documents", "content")
            top_k = fetched(self._merged(task_rankings, depth))
        ranks = {
            qid.as_py(): hits.values.to_numpy()
            for qid, hits in zip(top_k["query"], top_k["ranks"], strict=True)
        }
        is_ranked = np.zeros(self.n_documents, bool)
        for query_ranks in ranks.values():
            is_ranked[~query_ranks & _MAX_DOC_NUMBER] = True
        return Rankings(ranks, self._fields(np.flatnonzero(is_ranked)))

    def _merged(self, found: DataFrame, depth: int) -> DataFrame:
        """Merge per-task rankings into one per query, using a tree aggregation with bounded fan-in."""
        top_k = F.slice(
            reverse(sort_array(flatten(collect_list("ranks")))), 1, int(depth)
        ).alias("ranks")
        found = found.withColumn("part", spark_partition_id())
        n_parts = self._n_tasks
        while n_parts > 1:
            n_parts = -(-n_parts // _MERGED_AT_ONCE)
            found = found.groupBy("query", (col("part") % n_parts).alias("part")).agg(
                top_k
            )
        return found.drop("part")

    def _fields(self, numbers: np.ndarray) -> np.ndarray:
        """Fetch a row of ``Document`` fields for each of ``numbers``, which must be in ascending order."""
        with self._shared(numbers) as request:
            schema = ", ".join(f"{name} long" for name in Document._fields)
            metadata = self._scan(
                partial(_fetch_document_metadata, request=request), schema, "documents"
            ).toArrow()
        fields = np.empty((len(Document._fields), len(numbers)), np.int64)
        for batch in metadata.to_batches():
            fields[:, numbers.searchsorted(batch["number"])] = [
                column.to_numpy() for column in batch.columns
            ]
        return fields.T

    def _scan(
        self, func: Callable, schema: StructType | str, *columns: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's (document offset, shard) pairs, projected to the given columns.

        Uses ``mapInArrow`` because an RDD job would start new Python workers alongside the idle ones from indexing.
        """
        offsets = dict(zip(self._numbers.tolist(), self._firsts.tolist(), strict=True))
        shards = self._shards.select("shard", "n_documents", *columns)
        return shards.mapInArrow(
            lambda batches: func(_iter_shards_with_offsets(batches, offsets)), schema
        )

    @contextmanager
    def _shared(self, value: object) -> Iterator[Broadcast]:
        broadcast = self._context.broadcast(value)
        try:
            yield broadcast
        finally:
            broadcast.destroy()


def _iter_shards_with_offsets(
    batches: Iterator[pa.RecordBatch], offsets: dict[int, int]
) -> _ShardIterator:
    for batch in batches:
        yield from (
            (offsets[shard["shard"].as_py()], shard)
            for shard in batch.to_struct_array()
        )


def _to_local_indices(
    offset: int, shard: pa.StructScalar, numbers: np.ndarray
) -> np.ndarray:
    return (
        numbers[
            slice(
                *numbers.searchsorted([offset, offset + shard["n_documents"].as_py()])
            )
        ]
        - offset
    )


def _documents(
    offset: int, shard: pa.StructScalar, rows: np.ndarray
) -> list[np.ndarray]:
    """Return the ``Document`` fields, as columns, for the given shard-local row indices."""
    return [
        offset + rows,
        *shard["documents"]
        .values.to_numpy()
        .reshape(shard["n_documents"].as_py(), -1)[rows]
        .T,
    ]


def _fetch_document_metadata(
    shards: _ShardIterator, request: Broadcast
) -> Iterator[pa.RecordBatch]:
    for offset, shard in shards:
        yield pa.record_batch(
            _documents(offset, shard, _to_local_indices(offset, shard, request.value)),
            list(Document._fields),
        )


def _prune_shards(
    shards: _ShardIterator, request: Broadcast
) -> Iterator[pa.RecordBatch]:
    keep_mask = np.unpackbits(request.value).view(bool)
    for offset, shard in shards:
        index = pickle.loads(shard["content"].as_buffer())
        index.retain(keep_mask[offset : offset + shard["n_documents"].as_py()])
        row = {
            name: pa.repeat(value, 1)
            for name, value in shard.items()
            if name != "content"
        }
        yield pa.record_batch(row | {"content": [pickle.dumps(index)]})


def _fetch_document_terms(
    shards: _ShardIterator, numbers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a pickled {document number: terms} dict per matching shard, preserving the index's compact dtypes."""
    for offset, shard in shards:
        if len(idx := _to_local_indices(offset, shard, numbers)):
            terms = zip(
                (offset + idx).tolist(),
                pickle.loads(shard["content"].as_buffer()).terms_of(idx),
                strict=True,
            )
            yield pa.record_batch({"terms": [pickle.dumps(dict(terms))]})


def _build_queries(seeds: list[int], terms: pa.ChunkedArray) -> QueryBatch:
    terms_by_doc = {
        number: doc_terms
        for row in terms
        for number, doc_terms in pickle.loads(row.as_buffer()).items()
    }
    return QueryBatch.of([terms_by_doc[seed] for seed in seeds])


def _search(
    shards: _ShardIterator, request: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    seeds, terms, demoted, unused_bits = request.value
    queries = _build_queries(seeds, terms)
    is_unused = np.unpackbits(unused_bits).view(bool)
    top_k = np.full((len(queries.lengths), depth), _NO_RANK)
    families = TermFamilies(queries)
    groups = [
        (np.flatnonzero(mask), queries.only(mask))
        for _, mask in families.of_queries(queries)
    ]
    for (numbers, _, doc_ids, has_id), scorer in _blocks(
        shards, is_unused, queries.vocabulary, families
    ):
        id_order = np.flatnonzero(has_id)[np.argsort(doc_ids[has_id > 0])]
        starts, stops = (
            doc_ids[id_order].searchsorted(demoted[1], side)
            for side in ("left", "right")
        )
        for group_query_ids, group in groups:
            for chunk, scores in scorer.scores(group):
                query_ids = group_query_ids[chunk]
                pair_idx = np.flatnonzero(np.isin(demoted[0], query_ids))
                rows = query_ids.searchsorted(demoted[0, pair_idx])
                n_matches = stops[pair_idx] - starts[pair_idx]
                scores[
                    rows.repeat(n_matches),
                    id_order[expand_ranges(starts[pair_idx], n_matches)],
                ] = -1
                current_ranks = top_k[query_ids]
                top_k[query_ids] = _merge_top_k(
                    current_ranks,
                    _contenders(scores, numbers, current_ranks.min(axis=1)),
                )
    if (is_hit := top_k != _NO_RANK).any():
        yield pa.record_batch(
            {
                "query": np.arange(len(top_k)),
                "ranks": list_array(top_k[is_hit], is_hit.sum(axis=1)),
            }
        )


def _blocks(
    shards: _ShardIterator,
    is_unused: np.ndarray,
    vocabulary: np.ndarray,
    families: TermFamilies,
) -> Iterator[tuple[np.ndarray, Scorer]]:
    """Batch unused documents into bounded blocks per term family, yielding their ``Document`` fields and a scorer."""
    buffers: dict[int, list[tuple[list[np.ndarray], Postings]]] = defaultdict(list)

    def flush_block(family: int) -> tuple[np.ndarray, Scorer]:
        fields, parts = zip(*buffers.pop(family), strict=True)
        return np.concatenate(fields, axis=1), Scorer(parts, len(vocabulary))

    for offset, shard in shards:
        is_eligible = is_unused[offset : offset + shard["n_documents"].as_py()]
        if not is_eligible.any():
            continue
        postings = pickle.loads(shard["content"].as_buffer()).postings(
            vocabulary, is_eligible
        )
        for family, mask in families.of_documents(postings):
            buffers[family].append(
                (
                    _documents(offset, shard, np.flatnonzero(is_eligible)[mask]),
                    postings.only(mask),
                )
            )
            n_docs, n_postings = np.sum(
                [(part.n_documents, len(part.term)) for _, part in buffers[family]],
                axis=0,
            )
            if n_docs >= _BLOCK_DOCUMENTS or n_postings >= _BLOCK_POSTINGS:
                yield flush_block(family)
    yield from map(flush_block, list(buffers))


def _contenders(
    scores: np.ndarray, numbers: np.ndarray, lowest: np.ndarray
) -> np.ndarray:
    """Return top-k candidates for each row of ``scores``: a superset of the ranks at or above its ``lowest`` rank."""
    bits = scores.astype(np.float32).view(np.int32)
    is_candidate = bits >= (lowest >> _DOC_NUMBER_BITS).astype(np.int32)[:, None]
    if np.count_nonzero(is_candidate) * _RANKS_PER_PICK > bits.size:
        return _ranks(bits, numbers)
    flat_idx = np.flatnonzero(is_candidate)
    row_starts = np.arange(len(bits) + 1) * len(numbers)
    counts = np.diff(flat_idx.searchsorted(row_starts))
    ranks = np.full((len(bits), counts.max()), _NO_RANK)
    candidate_numbers = numbers[flat_idx - row_starts[:-1].repeat(counts)]
    ranks[np.arange(counts.max()) < counts[:, None]] = _ranks(
        bits.take(flat_idx), candidate_numbers
    )
    return ranks


def _ranks(score_bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return score_bits.astype(np.int64) << _DOC_NUMBER_BITS | _MAX_DOC_NUMBER - numbers


def _merge_top_k(ranks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the unsorted top k of both arrays for each row, where k is the width of ``ranks``."""
    combined = np.concatenate([ranks, candidates], axis=1)
    combined.partition(candidates.shape[1], axis=1)
    return combined[:, candidates.shape[1] :]

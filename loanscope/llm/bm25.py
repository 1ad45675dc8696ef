"""BM25 inverted index for one corpus shard, with batched query scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loanscope.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_offsets,
)
from loanscope.llm.words import count_pairs

# Weights are quantized to this unit, so their sums are exact in any order and identical documents get equal scores.
_WEIGHT_UNIT = 2.0**-30
# Traversing one posting costs about as much as this many cells of a matrix product.
_CELLS_PER_POSTING = 150
_MATRIX_CELLS = 1 << 22
_SCORES_PER_BATCH = 1 << 19
# Posting lists are padded to fixed-size blocks (strips), as fetching a strip is about as fast as fetching one posting.
_STRIP_SIZE = 8


@dataclass(frozen=True)
class Bm25:
    """The BM25 ranking function, with its parameters and corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weights(
        self,
        term_idx: np.ndarray,
        doc_idx: np.ndarray,
        tf: np.ndarray,
        doc_lengths: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> np.ndarray:
        """Compute the BM25 weight of each (term, document) pair from its term frequency and document frequency.

        ``term_idx`` indexes ``doc_freqs``, and ``doc_idx`` indexes ``doc_lengths``.
        """
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = self.k1 * (
            1 - self.b + self.b * doc_lengths / max(self.mean_length, 1e-9)
        )
        return idf[term_idx] * tf * (self.k1 + 1) / (tf + saturation[doc_idx])


@dataclass(frozen=True)
class QueryBatch:
    """Flattened query term sets: ``terms`` indexes the sorted ``vocabulary``, and query i has ``lengths[i]`` terms."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, term_ids: list[np.ndarray]) -> QueryBatch:
        # Only the distinct terms are sorted; sorting all of them would take several times the memory.
        encoded = pa.array(np.concatenate(term_ids)).dictionary_encode()
        vocabulary, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        terms = _downcast(rank)[encoded.indices.to_numpy()]
        return cls(
            vocabulary.astype(np.int64),
            terms,
            np.array([len(query_terms) for query_terms in term_ids]),
        )

    @cached_property
    def demand(self) -> np.ndarray:
        """The number of queries that contain each term."""
        return np.bincount(self.terms, minlength=len(self.vocabulary))

    def only(self, query_mask: np.ndarray) -> QueryBatch:
        """Filter the queries by ``query_mask``, keeping the same vocabulary."""
        return QueryBatch(
            self.vocabulary,
            self.terms[query_mask.repeat(self.lengths)],
            self.lengths[query_mask],
        )


@dataclass(frozen=True)
class Postings:
    """Term weights for documents numbered from 0, sorted by the term's index in the query vocabulary."""

    n_documents: int
    term: np.ndarray
    document: np.ndarray
    weight: np.ndarray

    def only(self, doc_mask: np.ndarray) -> Postings:
        """Filter the postings by ``doc_mask`` and renumber the remaining documents from 0."""
        indices = np.flatnonzero(doc_mask.take(self.document))
        new_ids = _downcast(lengths_to_offsets(doc_mask))
        return Postings(
            int(new_ids[-1]),
            self.term[indices],
            new_ids.take(self.document[indices]),
            self.weight[indices],
        )


class InvertedIndex:
    """Posting lists over documents numbered from 0. Supports queries from any shard."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_lengths: np.ndarray,
        doc_freqs: np.ndarray,
        term_ids: np.ndarray,
        bm25: Bm25,
    ):
        """``terms`` holds the concatenated documents as indices into the corpus-wide ``doc_freqs`` and ``term_ids``."""
        # Skip terms that occur in only one document of the corpus, as they cannot match any other.
        shared_terms = np.flatnonzero(doc_freqs > 1)
        shared_terms = shared_terms[np.argsort(term_ids[shared_terms])]
        rank = np.full(len(term_ids), -1)
        rank[shared_terms] = np.arange(len(shared_terms))
        terms = rank[terms]
        term_idx, doc_idx, tf = count_pairs(
            terms[terms >= 0], parent_indices(doc_lengths)[terms >= 0]
        )
        self._bm25 = bm25
        self._lengths = np.array(doc_lengths)
        self._term_ids = _downcast(term_ids[shared_terms])
        self._frequencies = _downcast(doc_freqs[shared_terms])
        self._list_length = _downcast(
            np.bincount(term_idx, minlength=len(shared_terms))
        )
        self._document = _downcast(doc_idx)
        self._counts = _downcast(tf)

    def terms_of(self, documents: np.ndarray) -> list[np.ndarray]:
        """Return the shared term IDs of each document. ``documents`` must be sorted in ascending order."""
        postings = np.flatnonzero(
            np.isin(np.arange(len(self._lengths)), documents).take(self._document)
        )
        term_idx = (
            lengths_to_offsets(self._list_length).searchsorted(postings, "right") - 1
        )
        doc_idx, term_idx, _ = count_pairs(self._document[postings], term_idx)
        return np.split(self._term_ids[term_idx], doc_idx.searchsorted(documents[1:]))

    def retain(self, doc_mask: np.ndarray) -> None:
        """Filter the postings in place by ``doc_mask``. Retained documents keep their indices, terms and weights."""
        postings = np.flatnonzero(doc_mask.take(self._document))
        lengths = np.diff(postings.searchsorted(lengths_to_offsets(self._list_length)))
        self._term_ids, self._frequencies = (
            self._term_ids[lengths > 0],
            self._frequencies[lengths > 0],
        )
        self._list_length = _downcast(lengths[lengths > 0])
        self._document, self._counts = self._document[postings], self._counts[postings]

    def postings(self, vocabulary: np.ndarray, doc_mask: np.ndarray) -> Postings:
        """Return the weighted postings for the sorted ``vocabulary`` and the documents selected by ``doc_mask``."""
        term_ids = self._term_ids.astype(np.int64)
        vocab_idx = vocabulary.searchsorted(term_ids)
        is_query_term = np.append(vocabulary, -1)[vocab_idx] == term_ids
        postings = np.flatnonzero(
            is_query_term.repeat(self._list_length) & doc_mask.take(self._document)
        )
        term_idx = parent_indices(self._list_length)[postings]
        doc_idx = self._document[postings].astype(np.intp)
        doc_freqs = self._frequencies.astype(np.int64)
        weights = self._bm25.weights(
            term_idx, doc_idx, self._counts[postings], self._lengths, doc_freqs
        )
        weights = np.ceil(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT
        new_ids = _downcast(lengths_to_offsets(doc_mask))
        return Postings(
            int(new_ids[-1]), _downcast(vocab_idx)[term_idx], new_ids[doc_idx], weights
        )

    def scores(
        self, queries: QueryBatch, doc_mask: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (query slice, score matrix) batches, with one row per query and one column per selected document."""
        return Scorer(
            [self.postings(queries.vocabulary, doc_mask)], len(queries.vocabulary)
        ).scores(queries)


class Scorer:
    """Scores queries against several merged ``Postings``, with documents numbered consecutively across them."""

    def __init__(self, shards: Sequence[Postings], n_terms: int):
        *doc_offsets, self._n_documents = lengths_to_offsets(
            np.array([shard.n_documents for shard in shards])
        )
        runs = [run_offsets(shard.term) for shard in shards]
        term_lengths = [
            (shard.term[offsets[:-1]], np.diff(offsets))
            for shard, offsets in zip(shards, runs, strict=True)
        ]
        self._list_length = np.zeros(n_terms, np.int64)
        for terms, lengths in term_lengths:
            self._list_length[terms] += lengths
        self._n_strips = -(-self._list_length // _STRIP_SIZE)
        self._first_strip = lengths_to_offsets(self._n_strips)

        # Padding has zero weight. Spread it across columns, as repeated additions to one cell would run serially.
        cursors = _STRIP_SIZE * self._first_strip
        columns = np.resize(_downcast(np.arange(self._n_documents)), cursors[-1])
        weights = np.zeros(cursors[-1])
        for doc_offset, shard, (terms, lengths) in zip(
            doc_offsets, shards, term_lengths, strict=True
        ):
            positions = expand_ranges(cursors[terms], lengths)
            columns[positions], weights[positions] = (
                doc_offset + shard.document,
                shard.weight,
            )
            cursors[terms] += lengths
        self._columns = columns.reshape(-1, _STRIP_SIZE)
        self._weights = weights.reshape(-1, _STRIP_SIZE)

    def scores(self, queries: QueryBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (query slice, score matrix) batches, with one row per query and one column per document.

        Terms shared by many queries and documents use a dense matrix product; the rest use posting list traversal.
        """
        n_queries = len(queries.lengths)
        match_counts = queries.demand * self._list_length
        dense_terms = np.flatnonzero(
            match_counts * _CELLS_PER_POSTING > n_queries * self._n_documents
        )
        dense_terms = dense_terms[
            np.argsort(-match_counts[dense_terms])[: _MATRIX_CELLS // self._n_documents]
        ]
        matrix = self._matrix(dense_terms)
        row_idx = np.full(len(match_counts), len(dense_terms))
        n_strips = self._n_strips.copy()
        row_idx[dense_terms], n_strips[dense_terms] = np.arange(len(dense_terms)), 0
        has_matches = match_counts > 0
        query_offsets = lengths_to_offsets(queries.lengths)

        batch_size = max(
            _SCORES_PER_BATCH // max(self._n_documents, len(dense_terms)), 1
        )
        for start, stop in pairwise([*range(0, n_queries, batch_size), n_queries]):
            query_terms = queries.terms[query_offsets[start] : query_offsets[stop]]
            matched_idx = np.flatnonzero(has_matches.take(query_terms))
            bounds = matched_idx.searchsorted(
                query_offsets[start : stop + 1] - query_offsets[start]
            )
            term_idx = query_terms[matched_idx].astype(np.intp)
            has_term = np.zeros((stop - start, len(dense_terms) + 1))
            has_term[parent_indices(np.diff(bounds)), row_idx[term_idx]] = 1
            scores = has_term[:, :-1] @ matrix
            lengths = n_strips[term_idx]
            strips = expand_ranges(self._first_strip[term_idx], lengths)
            offsets = lengths_to_offsets(lengths)[bounds]
            for query_scores, (lo, hi) in zip(
                scores, pairwise(offsets.tolist()), strict=True
            ):
                doc_idx = (
                    self._columns.take(strips[lo:hi], axis=0, mode="wrap")
                    .ravel()
                    .astype(np.intp)
                )
                np.add.at(
                    query_scores,
                    doc_idx,
                    self._weights.take(strips[lo:hi], axis=0, mode="wrap").ravel(),
                )
            yield slice(start, stop), scores

    def _matrix(self, terms: np.ndarray) -> np.ndarray:
        """Build a dense weight matrix with one row per given term and one column per document."""
        lengths = self._list_length[terms]
        matrix = np.zeros((len(terms), self._n_documents))
        positions = expand_ranges(_STRIP_SIZE * self._first_strip[terms], lengths)
        matrix[parent_indices(lengths), self._columns.take(positions)] = (
            self._weights.take(positions)
        )
        return matrix


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))

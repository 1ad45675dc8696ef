"""Clustering of common terms into families that co-occur, such as the terms of one language or genre.

Queries and documents in the same family share many terms, which can be scored with a small matrix product; those in
different families share few. Families only partition the work: every query still gets its full score for every
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loanscope.llm.batches import lengths_to_offsets
from loanscope.llm.bm25 import Postings, QueryBatch

_COMMON_TERMS = 2048
_MIN_FAMILY_TERMS = 32
_MAX_FAMILIES = 6


class TermFamilies:
    """Greedy term clustering that seeds each family from the query with the most unassigned common terms."""

    def __init__(self, queries: QueryBatch):
        common_terms = np.argsort(-queries.demand)[:_COMMON_TERMS]
        self._is_common = np.zeros(len(queries.vocabulary), bool)
        self._is_common[common_terms] = True
        self._family = np.full(len(queries.vocabulary), _MAX_FAMILIES, np.uint8)
        query_ids, term_ids = self._common_terms(queries)
        for family in range(_MAX_FAMILIES):
            seed_terms = term_ids[
                query_ids == np.bincount(query_ids, minlength=1).argmax()
            ]
            if len(seed_terms) < _MIN_FAMILY_TERMS:
                break
            self._family[seed_terms] = family
            is_unassigned = self._family[term_ids] == _MAX_FAMILIES
            query_ids = query_ids[is_unassigned]
            term_ids = term_ids[is_unassigned]
        self._is_common[term_ids] = False

    def of_queries(self, queries: QueryBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each family that has at least one query, with a boolean mask of its queries."""
        return self._members(*self._common_terms(queries), len(queries.lengths))

    def of_documents(self, postings: Postings) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each family that has at least one document, with a boolean mask of its documents."""
        indices = np.flatnonzero(self._is_common.take(postings.term))
        return self._members(
            postings.document[indices].astype(np.int64),
            postings.term[indices],
            postings.n_documents,
        )

    def _common_terms(self, queries: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(self._is_common[queries.terms])
        return (
            lengths_to_offsets(queries.lengths).searchsorted(indices, "right") - 1,
            queries.terms[indices],
        )

    def _members(
        self, text_ids: np.ndarray, term_ids: np.ndarray, n_texts: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Assign each text to the family with the most of its common terms, or to the first family if it has none."""
        votes = np.bincount(
            text_ids * _MAX_FAMILIES + self._family[term_ids],
            minlength=n_texts * _MAX_FAMILIES,
        )
        assignments = votes.reshape(n_texts, _MAX_FAMILIES).argmax(axis=1)
        return (
            (family, assignments == family)
            for family in np.unique(assignments).tolist()
        )

"""Retrieval-based packing of a corpus's documents into many sequences at once, over multiple search passes.

In each pass, open sequences retrieve the top results for their seed document from the whole corpus and consume them one
sequence at a time. A sequence that exhausts its results stays open and queries again, so it always takes the best
document still unused. The limits below bound the size of a pass, never which documents a seed can retrieve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np

from loanscope.llm.corpus_search import CorpusSearch, Document

SERIAL_BITS = 32

_MAX_LANES = 4096
_RANKS_PER_PASS = 1 << 20
_SEED_TOKENS_PER_PASS = 1 << 24
# Opening and filling a sequence consumes under three windows of token supply, so every lane due to close can be filled.
_WINDOWS_PER_LANE = 4


@dataclass
class _Lane:
    """State of the open sequence in a chain where each sequence is seeded by the previous one's overflow."""

    sequence_id: int
    filled: int = 0
    seed: Document | None = None
    doc_ids: set[int] = field(default_factory=set)


class SequencePacker:
    """Assigns documents to sequences, tracking one flag per document and the state of the open lanes."""

    def __init__(self, search: CorpusSearch, window: int):
        self._search = search
        self._window = window
        self._supply = search.supply
        self._indexed_supply = search.supply
        self._is_unused = np.ones(search.n_documents, bool)
        self._n_lanes, self._lane_numbers = 0, count()
        self._rest_starts: dict[int, int] = {}
        self._returned: list[Document] = []
        self._pieces: list[tuple[int, ...]] = []

    def passes(self) -> Iterator[np.ndarray]:
        """Yield the segments packed in each pass, as rows of document number, start, length, sequence id and offset."""
        lanes, max_queries = [], _MAX_LANES
        while self._is_unused.any():
            if 2 * len(lanes) <= self._lanes_wanted():
                lanes += self._open(self._lanes_wanted() - len(lanes))
            if lanes and self._is_unused.any():
                self._shrink_index(lanes)
                cumulative_tokens = np.cumsum(
                    [lane.seed.size for lane in lanes[:max_queries]]
                )
                query_lanes = lanes[
                    : max(cumulative_tokens.searchsorted(_SEED_TOKENS_PER_PASS), 1)
                ]
                # When seeds compete for the same documents, the next pass runs fewer queries with more results each.
                max_queries = max(2 * self._fill(query_lanes), 1)
                lanes = lanes[len(query_lanes) :] + [
                    lane for lane in query_lanes if lane.filled
                ]
            self._offer_rests()
            yield np.array(self._pieces, np.int64).reshape(-1, 5)
            self._pieces.clear()

    def _lanes_wanted(self) -> int:
        return min(
            max(
                self._supply // (_WINDOWS_PER_LANE * self._window),
                self._search.n_shards,
            ),
            _MAX_LANES,
        )

    def _open(self, n_lanes: int) -> list[_Lane]:
        """Open new lanes, with seeds spread evenly over the unused documents."""
        unused = np.flatnonzero(self._is_unused)
        seeds = self._search.describe(
            np.unique(unused[np.arange(n_lanes) * len(unused) // n_lanes])
        )
        lanes = [_Lane(next(self._lane_numbers) << SERIAL_BITS) for _ in seeds]
        self._n_lanes += len(lanes)
        for lane, seed in zip(lanes, seeds, strict=True):
            self._place(lane, seed, may_return=False)
        return [lane for lane in lanes if lane.filled]

    def _shrink_index(self, lanes: list[_Lane]) -> None:
        """Prune packed documents from the index whenever the token supply halves, as every pass scans the full index.

        Seeds are retained because their terms are still queried. An index as small as one shard is not worth rewriting.
        """
        is_large = self._indexed_supply * self._search.n_shards > self._search.supply
        if is_large and 2 * self._supply <= self._indexed_supply:
            is_needed = self._is_unused.copy()
            is_needed[[lane.seed.number for lane in lanes]] = True
            self._search.retain(is_needed)
            self._indexed_supply = self._supply

    def _fill(self, lanes: list[_Lane]) -> int:
        """Fill the lanes from their search results and return the number of sequences completed."""
        top_k = min(
            max(_RANKS_PER_PASS // len(lanes), 1), np.count_nonzero(self._is_unused)
        )
        seeds = [lane.seed.number for lane in lanes]
        seen_doc_ids = [lane.doc_ids for lane in lanes]
        rankings = self._search.rank(seeds, seen_doc_ids, self._is_unused, top_k)
        n_completed = 0
        for query, lane in enumerate(lanes):
            sequence_id = lane.sequence_id
            for document, is_fallback in rankings.of(query, self._is_unused):
                if is_fallback or not (
                    document.has_id and document.doc_id in lane.doc_ids
                ):
                    self._place(lane, document, may_return=True)
                if lane.sequence_id != sequence_id:
                    n_completed += 1
                    break
        return n_completed

    def _place(self, lane: _Lane, document: Document, may_return: bool) -> None:
        """Append the remaining tokens of ``document``, closing the lane if nothing is left to seed a new sequence."""
        start = self._rest_starts.pop(document.number, 0)
        self._is_unused[document.number] = False
        self._supply -= min(document.size - start, self._window)
        has_excess_lanes = may_return and self._n_lanes > self._lanes_wanted()
        while remaining := document.size - start:
            if not lane.filled:
                if has_excess_lanes and remaining < self._window:
                    self._rest_starts[document.number] = start
                    self._returned.append(document)
                    break
                lane.seed, lane.doc_ids = document, set()
            if document.has_id:
                lane.doc_ids.add(document.doc_id)
            length = min(remaining, self._window - lane.filled)
            self._pieces.append(
                (document.number, start, length, lane.sequence_id, lane.filled)
            )
            start, lane.filled = start + length, (lane.filled + length) % self._window
            lane.sequence_id += not lane.filled
        self._n_lanes -= not lane.filled

    def _offer_rests(self) -> None:
        """Requeue document remainders from closed lanes. Runs only between passes, as a pass's rankings omit them."""
        for document in self._returned:
            self._is_unused[document.number] = True
            self._supply += document.size - self._rest_starts[document.number]
        self._returned.clear()

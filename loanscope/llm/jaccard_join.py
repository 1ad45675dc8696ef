"""Exact Jaccard self-join on word shingles, size-aware (after Deng, Tao and Li, SIGMOD 2018).

Uses prefix filtering: with shingles sorted by ascending frequency, two sets that meet the threshold must overlap
within a *prefix* of each. Small sets are indexed by every shingle pair in their prefix, which gives many keys with
short posting lists. Large sets would produce too many pairs, so they scan the posting list of each single shingle.
The size boundary between the two minimizes the estimated cost. Every candidate pair is verified on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loanscope.llm.batches import (
    list_array,
    lengths_to_offsets,
    utf8,
    with_arrow_columns,
)
from loanscope.llm.components import connected_components
from loanscope.llm.overlap_tiles import spanning_links
from loanscope.llm.staging import ScratchTables, join_totals, materialized
from loanscope.llm.words import TokenizedTexts, window_hashes

# Cost of indexing a set under one key, which requires shuffles, relative to scanning one posting list entry.
INDEXING_COST = 100
# Cap on the scan cost per entry: a long posting list is mostly resolved by comparing its entries with a single hub.
MAX_SCAN_COST = 1000
# Maximum number of unresolved entries in a posting list to compare pairwise with the rest of the list.
MAX_PAIRED = 16
# The prefilter samples this multiple of the fraction of a set's shingles that must be unique to it to prune the set.
PREFILTER_MARGIN = Fraction(5, 3)

_SHINGLE_SCHEMA = "n_shingles long, fingerprint binary, shingles array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Document index for the Jaccard self-join; see ``build``."""

    threshold: Fraction
    members: DataFrame
    sets: DataFrame
    ranked: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        boundary: int | None = None,
    ):
        """Index the sets of distinct ``n_words``-word shingles of ``text``, lowercasing ASCII letters.

        Two documents match when the Jaccard similarity of their sets is at least ``threshold``. The comparison uses
        integer arithmetic, so exact ties match. Sets with fewer than ``boundary`` shingles are treated as small. The
        boundary is chosen by estimated cost by default and never affects the result. Shingles are compared by 64-bit
        hashes.

        A text shorter than ``n_words`` words yields one shingle. A null or blank text yields none and matches nothing.
        Long texts are not truncated. Every row is a document, even if its ``doc_id`` is null or duplicated; ids only
        label the results. Other columns are ignored, and empty input produces empty output.
        """
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        min_jaccard = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(col("doc_id").cast("long"), "text")

        with ScratchTables(docs.sparkSession, "shingles") as scratch:
            sampled = scratch.save(
                "shingles",
                _with_shingles(texts, n_words, PREFILTER_MARGIN * (1 - min_jaccard)),
            )
            members = materialized(sampled.drop("shingles"))
            distinct = sampled.filter("n_shingles > 0").groupBy(
                "fingerprint", "n_shingles"
            )
            distinct = distinct.agg(
                F.min("doc_id").alias("first_doc"), first("shingles").alias("shingles")
            )
            distinct = scratch.save(
                "shingles", distinct.withColumn("set_id", monotonically_increasing_id())
            )
            sets = materialized(distinct.select("fingerprint", "set_id", "first_doc"))
            candidates = scratch.save(
                "shingles", _prefilter_candidates(distinct, min_jaccard)
            )
            full_sets = scratch.save(
                "shingles", _full_shingle_sets(texts, candidates, n_words)
            ).filter("fingerprint = wanted")
            ranked = materialized(
                _shared_shingles(full_sets.dropDuplicates(["set_id"]), min_jaccard)
            )
        boundary = _choose_size_boundary(ranked) if boundary is None else boundary
        entries = materialized(
            _with_hubs(_build_index_entries(ranked, boundary, min_jaccard), min_jaccard)
        )
        return cls(min_jaccard, members, sets, ranked, entries)

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component.

        Entries in each posting list are first compared only with its hub, which connects a cluster of near-duplicates
        in linear time. Only entries outside the hub's component are then compared with the rest of their list:
        pairwise if there are few, otherwise in tiles.
        """
        hub_pairs = self.entries.filter(
            _may_link(
                "reach", "n_shingles", "hub.reach", "hub.n_shingles", self.threshold
            )
        )
        hub_edges = materialized(
            self._verified(hub_pairs.select("set_id", "hub.set_id"))
        )
        components = connected_components(hub_edges)
        cross_edges = materialized(self._bridges(components))
        if not cross_edges.isEmpty():
            components = connected_components(cross_edges.union(components))

        sets = materialized(_with_group(self.sets, components, "set_id", "group"))
        component_ids = sets.groupBy("group").agg(
            F.min("first_doc").alias("component_id")
        )
        labeled = self.members.join(
            join_totals(sets, component_ids, "group"), "fingerprint", "left"
        )
        return labeled.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``doc_a``, ``doc_b`` (their minimum ids) and ``similarity``."""
        pairs = (
            self._meeting(self.entries, self.entries)
            .filter("x.set_id < y.set_id")
            .select("x.set_id", "y.set_id")
        )
        edges = self._verified(pairs)
        for side in "ab":
            edges = edges.join(
                self.sets.selectExpr(f"set_id AS {side}", f"first_doc AS doc_{side}"),
                side,
            )
        return edges.selectExpr(
            "least(doc_a, doc_b) AS doc_a",
            "greatest(doc_a, doc_b) AS doc_b",
            "similarity",
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative`` id that identifies its set in ``links``."""
        labeled = self.members.join(self.sets, "fingerprint", "left")
        return labeled.select(
            "doc_id", coalesce("first_doc", "doc_id").alias("representative")
        )

    def _bridges(self, components: DataFrame) -> DataFrame:
        """Return the remaining edges needed to merge ``components`` that contain matching sets."""
        entries = _with_group(
            _with_group(self.entries, components, "set_id", "group"),
            components,
            "hub.set_id",
            "hub_group",
        )
        entries = entries.withColumns(
            {"is_apart": expr("group != hub_group"), "crowd": col("hub.set_id")}
        )
        entries = materialized(entries.drop("hub", "hub_group"))
        unresolved = materialized(
            join_totals(
                entries, entries.filter("is_apart").groupBy("key").count(), "key"
            )
        )

        pairwise = unresolved.filter(col("count") <= MAX_PAIRED)
        pairs = (
            self._meeting(pairwise.filter("is_apart"), pairwise)
            .filter("x.group != y.group")
            .select("x.set_id", "y.set_id")
        )
        cross_edges = self._verified(pairs).select("a", "b")
        tiled = unresolved.filter(col("count") > MAX_PAIRED).select(
            "crowd", "set_id", "group", "is_apart"
        )
        if not tiled.count():
            return cross_edges
        tiled = materialized(tiled.distinct().join(self.ranked, "set_id"))
        return cross_edges.union(spanning_links(tiled, self.threshold))

    def _meeting(self, left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.alias("x").join(right.alias("y"), "key")
        return joined.filter(
            _may_link(
                "x.reach", "x.n_shingles", "y.reach", "y.n_shingles", self.threshold
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = (
            candidates.toDF("x", "y")
            .filter("x != y")
            .selectExpr("least(x, y) a", "greatest(x, y) b")
            .distinct()
        )
        for side in "ab":
            sets = self.ranked.selectExpr(
                f"set_id AS {side}",
                f"n_shingles AS n_{side}",
                f"shared AS shared_{side}",
            )
            pairs = pairs.join(sets, side)
        overlap = F.size(array_intersect("shared_a", "shared_b")).cast("long")
        total_size = col("n_a") + col("n_b")
        matches = pairs.filter(_meets_threshold(overlap, total_size, self.threshold))
        return matches.select(
            "a", "b", (overlap / (total_size - overlap)).alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id cannot be identified
    and are dropped.
    """
    components = JaccardJoin.build(docs, n_words, threshold).components()
    retained_ids = materialized(
        components.filter("doc_id = component_id").select("doc_id")
    )
    retained = docs.join(retained_ids.hint("shuffle_hash"), "doc_id", "semi")
    return (
        retained.groupBy("doc_id")
        .agg(min_by(struct(docs["*"]), utf8("text")).alias("row"))
        .select("row.*")
    )


def _with_shingles(texts: DataFrame, n_words: int, fraction: Fraction) -> DataFrame:
    """Replace ``text`` with its set's size, fingerprint and shingles in the lowest ``fraction`` of the hash range."""
    compute = partial(
        _compute_shingle_sets,
        n_words=n_words,
        highest=np.uint64(int(min(fraction, 1) * (2**64 - 1))),
    )
    return with_arrow_columns(texts, compute, _SHINGLE_SCHEMA, utf8("text")).drop(
        "text"
    )


def _compute_shingle_sets(texts: pa.Array, n_words: int, highest: np.uint64) -> dict:
    words = TokenizedTexts.of(texts, lower=True)
    # Zero-pad each text so that a short text still yields one shingle without overlapping the next text.
    padded = np.zeros(len(words.ids) + n_words * len(texts), np.uint64)
    padded[np.arange(len(words.ids)) + n_words * words.text_of] = words.hashes[
        words.ids
    ]
    hashes = window_hashes(padded, n_words)
    n_windows = np.maximum(words.counts - n_words + 1, words.counts > 0)

    sizes, fingerprints, samples = [], [], []
    for start, count in zip(
        lengths_to_offsets(words.counts + n_words)[:-1].tolist(),
        n_windows.tolist(),
        strict=True,
    ):
        doc_hashes = np.sort(hashes[start : start + count])
        doc_hashes = np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )
        sizes.append(len(doc_hashes))
        fingerprints.append(xxhash.xxh3_128_digest(doc_hashes))
        samples.append(doc_hashes[: doc_hashes.searchsorted(highest, side="right")])
    shingles = list_array(
        np.concatenate(samples).view(np.int64),
        np.array([len(doc_hashes) for doc_hashes in samples]),
    )
    return {"n_shingles": sizes, "fingerprint": fingerprints, "shingles": shingles}


def _prefilter_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune sets that cannot meet the threshold because too many of their shingles occur in no other set.

    Counting only a fixed hash range across all sets is enough to prune most of a corpus, with a much smaller shuffle.
    """
    by_shingle = sets.select("set_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.count("*").alias("n_sets"), F.max("set_id").alias("set_id")
    ).filter("n_sets = 1")
    with_counts = sets.drop("shingles").join(
        singletons.groupBy("set_id").count(), "set_id", "left"
    )
    return with_counts.filter(
        col("n_shingles") - zeroifnull("count") >= _min_overlap(threshold)
    )


def _full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, n_words: int
) -> DataFrame:
    """Compute all shingles for the rows that have a candidate's document id.

    Ids may be duplicated, so only rows whose fingerprint equals ``wanted`` contain the candidate's set.
    """
    lookup = candidates.select(
        "set_id", "first_doc", col("fingerprint").alias("wanted")
    ).hint("shuffle_hash")
    return _with_shingles(
        texts.join(lookup, col("doc_id").eqNullSafe(col("first_doc"))),
        n_words,
        Fraction(1),
    )


def _shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``shared`` shingles, sorted by ascending frequency.

    ``prefix`` is the number that fall in the set's prefix, and ``scan_cost`` the cost of scanning their posting lists.
    """
    exploded = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").count().filter("count > 1")
    by_rarity = sort_array(collect_list(struct("count", "shingle"))).alias("by_rarity")
    ranked = (
        join_totals(exploded, counts, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(by_rarity)
    )
    prefix_len = (F.size("by_rarity") - _min_overlap(threshold) + 1).cast("int")
    lengths = F.slice("by_rarity.count", 1, col("prefix"))
    scan_cost = aggregate(
        lengths,
        lit(0).cast("long"),
        lambda cost, n: cost + least(n, lit(MAX_SCAN_COST)),
    )
    ranked = ranked.withColumn("prefix", prefix_len).filter("prefix > 0")
    return ranked.withColumns(
        {"shared": col("by_rarity.shingle"), "scan_cost": scan_cost}
    ).drop("by_rarity")


def _choose_size_boundary(ranked: DataFrame) -> int:
    """Return the size boundary that maximizes the savings of pair indexing over scanning.

    Set sizes are bucketed on a log scale, with four buckets per power of two.
    """
    prefix_len = col("prefix").cast("double")
    savings = (
        INDEXING_COST * prefix_len
        + col("scan_cost")
        - INDEXING_COST * prefix_len * (prefix_len + 1) / 2
    )
    buckets = ranked.groupBy(floor(4 * log2("n_shingles"))).agg(
        F.max("n_shingles"), F.sum(savings)
    )
    buckets = sorted(buckets.collect())
    boundaries = [0, *(max_size + 1 for _, max_size, _ in buckets)]
    return boundaries[
        np.argmax(
            list(accumulate((cost_saved for _, _, cost_saved in buckets), initial=0.0))
        )
    ]


def _build_index_entries(
    ranked: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Build the inverted index entries, each with a ``key``, a set and its ``reach``.

    ``reach`` is an upper bound on the overlap with any set for which this is the first common key.
    """
    n_shared = F.size("shared").cast("long").alias("n_shared")
    # Small sets that are large enough to match a large set are also indexed by single shingles.
    eligible = ranked.filter(
        col("n_shingles") * threshold.denominator >= boundary * threshold.numerator
    )
    singles = eligible.select(
        "set_id",
        "n_shingles",
        n_shared,
        posexplode(F.slice("shared", 1, col("prefix"))),
    )
    singles = singles.selectExpr(
        "col AS key", "set_id", "n_shingles", "n_shared - pos AS reach"
    )

    # Append a sentinel to every set so that sets needing only one common shingle still share a pair.
    head = F.slice(
        array_append("shared", lit(0).cast("long")), 1, col("prefix") + 1
    ).alias("head")
    pairs = ranked.filter(col("n_shingles") < boundary).select(
        "set_id", "n_shingles", n_shared, head
    )
    pairs = pairs.select("*", posexplode("head")).selectExpr(
        "*", "explode(slice(head, 1, pos)) AS earlier"
    )
    return singles.union(
        pairs.selectExpr(
            "xxhash64(earlier, col)", "set_id", "n_shingles", "n_shared - pos + 1"
        )
    )


def _with_hubs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each posting list's ``hub`` to its entries and drop entries that cannot match.

    The hub is the set with the highest ratio of ``reach`` to size. In a matching pair, the smaller set's ``reach``
    meets the threshold against a set of its own size. An entry that misses the threshold even against the smallest
    such set in its posting list cannot have a match whose first common key is this one.
    """
    max_overlap = col("reach")
    size = col("n_shingles")
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("length"),
        F.max(
            struct((max_overlap / size).alias("share"), "set_id", "n_shingles", "reach")
        ).alias("hub"),
        F.min(when(_meets_threshold(max_overlap, 2 * size, threshold), size)).alias(
            "smallest"
        ),
    )
    joined = join_totals(entries, key_stats.filter("length > 1"), "key")
    return joined.filter(
        _meets_threshold(max_overlap, size + col("smallest"), threshold)
    ).drop("length", "smallest")


def _with_group(
    df: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = df.withColumn("node", col(node_col)).join(components, "node", "left")
    return joined.withColumn(name, coalesce("component", "node")).drop(
        "node", "component"
    )


def _may_link(
    max_overlap: str,
    size: str,
    other_max_overlap: str,
    other_size: str,
    threshold: Fraction,
) -> Column:
    return _meets_threshold(
        least(max_overlap, other_max_overlap), col(size) + col(other_size), threshold
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _min_overlap(threshold: Fraction) -> Column:
    return expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )

"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH and exact reranking."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType

from loanscope.llm.batches import list_array, lengths_to_offsets, run_offsets
from loanscope.llm.bounded import sample_by_hash
from loanscope.llm.stable_hashing import HashFamily
from loanscope.llm.staging import materialized
from loanscope.llm.words import count_pairs
from loanscope.session import ship_library, task_slots

TILE_ROWS = 1024
GROUP_ENTRIES = 50_000
# Maximum number of candidate lists merged at once for a query.
FAN_IN = 1024
HASH_COUNTS = (4, 6, 8, 12, 16, 24)
SLOT_WIDTHS = np.geomspace(0.02, 40, 128).tolist()

_NEIGHBOURS_SCHEMA = (
    "query_id long, group long, found array<struct<loss double, vec_id long>>"
)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float = 0.96,
    n_tables: int = 8,
    n_probes: int = 32,
    n_trial_queries: int = 200,
    n_trial_rows: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` corpus rows by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each corpus row is indexed in ``n_tables``
    hash tables, and each query probes ``n_probes`` buckets per table. The hash count and width are tuned against
    brute-force results for up to ``n_trial_queries`` queries: among the configurations that reach ``recall``, the one
    with the fewest collisions on ``n_trial_rows`` sampled rows is selected. Queries with fewer than ``k`` results fall
    back to brute-force search. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties are
    broken by ascending id.

    Drops rows with a null id and vectors that are null, empty, all zero or have a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Short vectors are zero-padded. Empty input yields
    empty output.
    """
    ship_library(corpus.sparkSession)
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    corpus = materialized(
        _prepare_vectors(corpus)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    queries = materialized(_prepare_vectors(queries))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    agg_exprs = count("*"), F.max(size("vector")), F.max(norm)
    n_rows, row_dimensions, largest_norm = corpus.agg(*agg_exprs).first()
    n_queries, query_dimensions, _ = queries.agg(*agg_exprs).first()
    if not (n_rows and n_queries):
        return _rank_neighbours(
            corpus.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        )

    brute_force = HashFamily(
        max(row_dimensions, query_dimensions), largest_norm, seed=seed
    )
    sample_hash = xxhash64("vec_id", lit(seed))
    trial_queries = materialized(sample_by_hash(queries, sample_hash, n_trial_queries))
    ground_truth = _rank_neighbours(_search(trial_queries, corpus, brute_force, k))
    true_pairs = corpus.join(broadcast(ground_truth), "vec_id").join(
        broadcast(trial_queries.toDF("query_id", "query")), "query_id"
    )
    sample = sample_by_hash(corpus, sample_hash, n_trial_rows).toArrow()
    family = _tune_hash_family(
        replace(brute_force, n_tables=n_tables, n_probes=n_probes),
        true_pairs.toArrow(),
        sample,
        recall,
    )

    found = materialized(_search(queries, corpus, family, k)).filter(size("found") == k)
    if found.count() < n_queries:
        fallback_queries = queries.join(found, col("vec_id") == col("query_id"), "anti")
        found = found.union(
            _search(materialized(fallback_queries), corpus, brute_force, k)
        )
    return _rank_neighbours(found)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _tune_hash_family(
    family: HashFamily, true_pairs: pa.Table, sample: pa.Table, recall: float
) -> HashFamily:
    """Return the configuration with the fewest collisions that reaches ``recall`` on the true query-neighbour pairs."""
    if not len(true_pairs):
        return family
    _, first_idx, query_idx = np.unique(
        true_pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = _matrix(true_pairs["query"].take(first_idx), family)
    neighbours = _matrix(true_pairs["vector"], family)
    sample_vectors = _matrix(sample["vector"], family)

    def meets_recall(config: HashFamily) -> bool:
        probes = config.probes(queries).reshape(len(queries), config.n_tables, -1)
        return (probes[query_idx] == config.buckets(neighbours)[:, :, None]).any(
            axis=(1, 2)
        ).mean() >= recall

    def count_collisions(config: HashFamily) -> int:
        buckets = np.sort(config.buckets(sample_vectors), axis=None)
        probes = np.sort(config.probes(queries), axis=None)
        return (
            np.searchsorted(buckets, probes, side="right")
            - np.searchsorted(buckets, probes)
        ).sum()

    narrowest_configs = []
    for n_hashes in HASH_COUNTS:
        configs = [
            replace(family, n_hashes=n_hashes, width=width) for width in SLOT_WIDTHS
        ]
        narrowest_configs += configs[bisect_left(configs, True, key=meets_recall) :][:1]
    return min(narrowest_configs, key=count_collisions, default=family)


def _search(
    queries: DataFrame, corpus: DataFrame, family: HashFamily, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates from the buckets it probes.

    Each bucket, however large, is split into tiles of about ``TILE_ROWS`` rows by ``TILE_ROWS`` queries. Tiles are
    hash-partitioned into groups, and each vector is shuffled once to each group that needs it.
    """
    row_buckets = materialized(_assign_buckets(corpus, family, family.buckets))
    query_buckets = materialized(_assign_buckets(queries, family, family.probes))
    all_buckets = row_buckets.withColumn("is_row", lit(True)).union(
        query_buckets.withColumn("is_row", lit(False))
    )
    n_rows = count_if("is_row")
    n_queries = count_if(~col("is_row"))
    row_parts = ceil(n_rows / TILE_ROWS)
    query_parts = ceil(n_queries / TILE_ROWS)
    entry_count = (n_rows * query_parts + n_queries * row_parts).alias("n_entries")
    split_counts = all_buckets.groupBy("bucket").agg(
        row_parts.alias("row_parts"), query_parts.alias("query_parts"), entry_count
    )
    split_counts = materialized(split_counts.filter("n_entries > 0"))
    n_entries = split_counts.agg(zeroifnull(F.sum("n_entries"))).first()[0]
    n_groups = max(n_entries // GROUP_ENTRIES, 2 * task_slots(corpus.sparkSession))

    def assign_tiles(
        buckets: DataFrame, vectors: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        replicated = buckets.join(split_counts, "bucket").select(
            "vec_id",
            "bucket",
            pmod(xxhash64("vec_id"), col(salt_col)).alias(salt_col),
            explode(sequence(lit(0).cast("long"), col(replicate_col) - 1)).alias(
                replicate_col
            ),
        )
        tile_id = xxhash64("bucket", "row_parts", "query_parts")
        grouped = replicated.repartition("vec_id").groupBy(
            "vec_id", pmod(tile_id, lit(n_groups)).alias("group")
        )
        return grouped.agg(collect_list(tile_id).alias("tiles")).join(vectors, "vec_id")

    tiled_queries = assign_tiles(query_buckets, queries, "query_parts", "row_parts")
    tiled_rows = assign_tiles(row_buckets, corpus, "row_parts", "query_parts")
    cogrouped = tiled_queries.groupBy("group").cogroup(tiled_rows.groupBy("group"))
    reranked = cogrouped.applyInArrow(
        lambda left, right: _rerank(left, right, family, k), _NEIGHBOURS_SCHEMA
    )
    return _merged(reranked, n_groups, k)


def _merged(candidates: DataFrame, n_groups: int, k: int) -> DataFrame:
    """Tree-aggregate each query's top ``k`` distinct candidates, since a query may have results in every group."""
    sorted_candidates = sort_array(flatten(collect_list("found"))).alias("found")
    deduplicated = F.filter("found", lambda x, i: ~x.eqNullSafe(get("found", i - 1)))
    while n_groups > 1:
        n_groups = math.ceil(n_groups / FAN_IN)
        candidates = candidates.groupBy(
            "query_id", (col("group") % n_groups).alias("group")
        ).agg(sorted_candidates)
        candidates = candidates.withColumn("found", F.slice(deduplicated, 1, k))
    return candidates.drop("group")


def _assign_buckets(
    vectors: DataFrame, family: HashFamily, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def compute_buckets(column: pa.Array) -> pa.Array:
        keys = key_fn(_matrix(column, family))
        return list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    return vectors.select(
        "vec_id",
        explode(arrow_udf(compute_buckets, ArrayType(LongType()))("vector")).alias(
            "bucket"
        ),
    )


def _rerank(
    queries: pa.Table, corpus: pa.Table, family: HashFamily, k: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    row_ids = corpus["vec_id"].to_numpy()
    query_matrix = _matrix(queries["vector"], family)
    row_matrix = _matrix(corpus["vector"], family)
    # Matrix products round differently across tiles, so use them only to shortlist candidates, within a tolerance.
    tolerance = 1e-12 * family.largest_norm * np.linalg.norm(query_matrix, axis=1)
    thresholds = np.full(len(queries), -np.inf)
    queries_by_tile = _tile_members(queries)
    candidates = [np.empty((2, 0), np.int64)]
    for tile_id, tile_rows in sorted(
        _tile_members(corpus).items(), key=lambda item: -len(item[1])
    ):
        if (tile_queries := queries_by_tile.get(tile_id)) is not None:
            scores = query_matrix[tile_queries] @ row_matrix[tile_rows].T
            if len(tile_rows) > k:
                thresholds[tile_queries] = np.maximum(
                    thresholds[tile_queries],
                    np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                    - tolerance[tile_queries],
                )
            query_idx, row_idx = np.nonzero(scores >= thresholds[tile_queries, None])
            candidates.append(np.stack([tile_queries[query_idx], tile_rows[row_idx]]))

    query_idx, row_idx, _ = count_pairs(*np.concatenate(candidates, axis=1))
    loss = np.zeros(len(query_idx))
    for query_values, row_values in zip(
        query_matrix.T.copy(), row_matrix.T.copy(), strict=True
    ):
        loss -= query_values[query_idx] * row_values[row_idx]
    order = np.lexsort((row_ids[row_idx], loss, query_idx))
    order = order[row_ids[row_idx[order]] != query_ids[query_idx[order]]]
    counts = np.bincount(query_idx[order], minlength=len(queries))
    top_k = order[
        np.arange(len(order)) - lengths_to_offsets(counts)[query_idx[order]] < k
    ]
    neighbours = pa.StructArray.from_arrays(
        [loss[top_k], row_ids[row_idx[top_k]]], ["loss", "vec_id"]
    )
    neighbour_lists = list_array(neighbours, np.minimum(counts, k))
    return pa.table(
        {"query_id": query_ids, "group": queries["group"], "found": neighbour_lists}
    )


def _tile_members(vectors: pa.Table) -> dict[int, np.ndarray]:
    tile_lists = vectors["tiles"].combine_chunks()
    tile_ids = tile_lists.flatten().to_numpy()
    order = np.argsort(tile_ids)
    offsets = run_offsets(tile_ids[order])
    members = np.split(
        pc.list_parent_indices(tile_lists).to_numpy()[order], offsets[1:-1]
    )
    return dict(zip(tile_ids[order[offsets[:-1]]].tolist(), members, strict=False))


def _matrix(vectors: pa.Array | pa.ChunkedArray, family: HashFamily) -> np.ndarray:
    matrix = np.zeros((len(vectors), family.n_dimensions))
    has_value = (
        np.arange(family.n_dimensions)
        < np.asarray(pc.list_value_length(vectors))[:, None]
    )
    matrix[has_value] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _rank_neighbours(found: DataFrame) -> DataFrame:
    exploded = found.select("query_id", posexplode("found"))
    return exploded.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )

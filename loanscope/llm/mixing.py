"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from loanscope.llm.staging import materialized
from loanscope.llm.words import WORD_PATTERN

SourceWeightFn = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a DataFrame with one row per ``source``. Sources without a positive weight are excluded."""

ROWS_PER_SLICE = 100_000
MIN_SLICE_BITS = 6

_ROW_BITS = 33


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeightFn:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = coalesce(
        try_element_at(weight_map.cast("map<string, double>"), col("source")),
        lit(float(default)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        # Sources can be high-cardinality (e.g. web hosts), so rank per range partition to avoid a global window.
        ordered = sources.orderBy(asc_nulls_last("source")).withColumn(
            "serial", monotonically_increasing_id()
        )
        ordered = materialized(
            ordered.withColumn("part", shiftright("serial", _ROW_BITS))
        )
        partition_offsets = (
            ordered.groupBy("part")
            .count()
            .select("part", _exclusive_running_sum("count", [], "part").alias("before"))
        )
        rank = col("before") + col("serial") % (1 << _ROW_BITS)
        weight = lit([float(weight) for weight in weights])[
            (rank % len(weights)).cast("int")
        ]
        return ordered.join(partition_offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget`` times the corpus word count.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed to the others by weight. A document's expected copy count is ``target / source_size``.
    Systematic sampling takes the running sum of these counts within a source, adds one random offset, and assigns
    a copy for each integer the sum crosses. Documents are ordered by size, so each source deviates from its target
    by less than the size of its largest document.

    Adds or replaces ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words across all
    copies). Null or empty texts have size 0, and sources without words get no copies. A null source forms its own
    group. Duplicate rows and rows with a null id count as separate documents. Ties in size are broken by a seeded
    hash of id and text, so results are deterministic regardless of partitioning. Empty input yields empty output.
    """
    slice_bits = max(MIN_SLICE_BITS, (docs.count() // ROWS_PER_SLICE).bit_length())
    sized_docs = docs.select(
        struct("*").alias("doc"),
        coalesce(concat(lit("="), "source"), lit("")).alias("source_key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("slice", shiftright("draw", 64 - slice_bits))

    bucket_keys = ["source_key", "size", "slice"]
    bucket_counts = materialized(sized_docs.groupBy(*bucket_keys).count())
    sources = bucket_counts.groupBy("source_key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source = when(col("source_key") != "", substr("source_key", lit(2)))
    targets = _allocate_source_targets(
        weight_fn(sources.withColumn("source", source)), budget, max_epochs
    )

    docs_with_offsets = sized_docs.join(
        _with_row_offsets(bucket_counts, targets).hint("shuffle_hash"), bucket_keys
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    )
    expected_copies = least(
        zeroifnull(try_divide("target", "source_size")), lit(float(max_epochs))
    )
    offset = shiftrightunsigned(xxhash64(lit(seed), "source_key"), 11) / float(1 << 53)
    # Accumulate only the fractional part so rounding error in a long sum cannot push copies past the epoch limit.
    fraction = expected_copies - floor(expected_copies)
    copies = (
        floor(expected_copies)
        + floor(offset + col("rank") * fraction)
        - floor(offset + (col("rank") - 1) * fraction)
    )
    plan_columns = {
        "size": col("size"),
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": copies,
        "taken": copies * col("size"),
    }
    input_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in plan_columns
    ]
    return docs_with_offsets.withColumn("rank", rank).select(
        *input_columns, *(value.alias(name) for name, value in plan_columns.items())
    )


def mix_sources(docs: DataFrame, weight_fn: SourceWeightFn, **options) -> DataFrame:
    """Return each row of ``docs`` once per copy assigned by ``plan_mix``, with all columns unchanged."""
    plan = plan_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        weight_fn,
        **options,
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("row", repeats).select("row.*")


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialized(
        sources.select("source_key", "source_size", weight.alias("weight"))
    )
    max_words = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = max_words <= col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.select(
                "source_key",
                "source_size",
                least(max_words, col("weight") * rate).alias("target"),
            )
        rate = next_rate


def _with_row_offsets(bucket_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each bucket's source target and row offset (the number of that source's documents in preceding buckets).

    The windows run over distinct sizes per source and slices per size, never over individual documents.
    """
    size_counts = (
        bucket_counts.groupBy("source_key", "size")
        .agg(F.sum("count").alias("count"))
        .join(targets, "source_key")
    )
    size_counts = size_counts.withColumn(
        "smaller", _exclusive_running_sum("count", ["source_key"], "size")
    ).drop("count")
    row_offset = col("smaller") + _exclusive_running_sum(
        "count", ["source_key", "size"], "slice"
    )
    return bucket_counts.join(size_counts, ["source_key", "size"]).withColumn(
        "before", row_offset
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))

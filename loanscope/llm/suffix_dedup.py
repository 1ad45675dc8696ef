"""Exact substring deduplication using suffix arrays built bucket by bucket.

A *window* is the first ``min_length`` bytes of a suffix, and its *anchor* (minimizer) is the minimum hash of its
fixed-length substrings. Equal windows have equal anchors, so suffixes are sharded by anchor and duplicates always land
in the same shard. Consecutive windows usually share an anchor and are shuffled as one *piece* of text. An anchor that
occurs once needs no sorting, so its text is never sent to a shard. Hashes are only used for partitioning: every
duplicate is verified by comparing bytes.

Every stage tracks the *unique* windows rather than the duplicates. Each has a single location, so no stage has to list
all occurrences of a passage shared by a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanscope.llm.batches import (
    flatten_bytes,
    rechunk_batches,
    parent_indices,
    expand_ranges,
    run_offsets,
    utf8,
)
from loanscope.llm.difference_cover import sorted_buckets
from loanscope.llm.staging import materialized
from loanscope.operators.joins import MAX_BROADCAST_ROWS
from loanscope.session import ship_library

SHARD_BYTES = 1 << 20
MAX_PIECES_PER_ANCHOR = 1000

_TILE_BYTES = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_END = (1 << 31) - 1
_OUTPUT_COLUMNS = ("text", "n_bytes", "removed", "kept_bytes")
_ROW_KEY = ["row_id", "row_check"]
_RANGE_SCHEMA = "row_id long, row_check int, start int, stop int"
_PIECE_SCHEMA = (
    "row_id long, row_check int, start int, anchor long, copies long, data binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Replaces ``text`` with the remaining text, dropping any partially removed character, and adds
    ``n_bytes`` (original size), ``removed`` (maximal byte ranges, ``start`` to ``stop``) and ``kept_bytes``. These
    overwrite input columns of the same names; other columns pass through. ``max_pieces_per_anchor`` limits the work per
    task and never affects the result.

    A null text is treated as empty and stays null. Texts shorter than ``min_length`` are unchanged, and long texts are
    not truncated. Every row is a separate document regardless of ``doc_id``, so duplicate rows count as duplicate text.
    Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    ship_library(docs.sparkSession)
    margin = min_length // 6
    anchor_length, *longer_anchor_lengths = (
        max(margin, 1),
        min_length - margin,
        min_length,
    )

    passthrough_columns = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("row_id"),
        F.hash("text").alias("row_check"),
        utf8("text").alias("data"),
        col("text").isNotNull().alias("has_text"),
        struct(*(struct("*")[name].alias(name) for name in passthrough_columns)).alias(
            "others"
        ),
    )
    candidate_windows = _gaps(col("singles"), F.length("data") - (min_length - 1))
    covered = transform(
        candidate_windows,
        lambda gap: _range(gap["start"], gap["stop"] + (min_length - 1)),
    )

    unique_by_anchor = materialized(
        _find_unique_anchor_windows(keyed_docs, min_length, anchor_length)
    )
    candidates = _join_unique_ranges(keyed_docs, unique_by_anchor).withColumn(
        "covered", covered
    )
    regions = candidates.select(
        *_ROW_KEY,
        lit(1).cast("long").alias("copies"),
        inline(_apply_to_ranges(_extract_regions, "covered")),
    )
    pieces = materialized(_pieces(regions, min_length, anchor_length))
    pieces = _split_skewed_anchors(
        pieces, min_length, longer_anchor_lengths, max_pieces_per_anchor
    )

    n_shards = (pieces.agg(F.sum(F.length("data"))).first()[0] or 0) // SHARD_BYTES + 1
    n_shards = max(
        n_shards, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shards = pieces.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    ).groupBy("shard")
    unique_by_suffix = shards.applyInArrow(
        lambda shard: _find_unique_windows(shard, min_length), _RANGE_SCHEMA
    )
    unique_ranges = _ranges_by_row(
        unique_by_suffix.unionByName(
            unique_by_anchor.select(*_ROW_KEY, inline("singles"))
        )
    )

    annotated = _join_unique_ranges(keyed_docs, unique_ranges).withColumn(
        "covered", covered
    )
    annotated = annotated.withColumn("kept", _gaps(col("covered"), F.length("data")))
    cleaned = annotated.select(
        "others",
        when(col("has_text"), _apply_to_ranges(_concat_whole_characters, "kept")).alias(
            "text"
        ),
        F.length("data").cast("long").alias("n_bytes"),
        _gaps(col("kept"), F.length("data")).alias("removed"),
        _apply_to_ranges(_concat_ranges, "kept").cast("binary").alias("kept_bytes"),
    )
    return cleaned.select("others.*", *_OUTPUT_COLUMNS)


def _find_unique_anchor_windows(
    docs: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each row's ranges of windows whose anchor occurs only once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "data"):
            runs = _anchor_runs(*flatten_bytes(chunk["data"]), length, anchor_length)
            _, first_indices, counts = np.unique(
                runs.anchor, return_index=True, return_counts=True
            )
            row, start, n_windows, anchor = (column[first_indices] for column in runs)
            ranges = _build_range_table(chunk, row, start, start + n_windows)
            yield ranges.append_column("anchor", pa.array(anchor)).append_column(
                "n_runs", pa.array(counts)
            )

    runs = docs.select(*_ROW_KEY, "data").mapInArrow(
        extract_anchors, f"{_RANGE_SCHEMA}, anchor long, n_runs long"
    )
    location_aggs = [first(name).alias(name) for name in (*_ROW_KEY, "start", "stop")]
    unique_ranges = _ranges_by_row(
        runs.groupBy("anchor")
        .agg(F.sum("n_runs").alias("n_runs"), *location_aggs)
        .filter("n_runs = 1")
    )
    # Taking the complement twice merges adjacent ranges.
    gaps = unique_ranges.select(
        *_ROW_KEY, _gaps(col("singles"), lit(_NO_END)).alias("between")
    )
    return gaps.select(*_ROW_KEY, _gaps(col("between"), lit(_NO_END)).alias("singles"))


def _pieces(regions: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split text regions into pieces whose windows share an anchor."""
    split_fn = partial(_split_into_pieces, length=length, anchor_length=anchor_length)
    return regions.select(*_ROW_KEY, "start", "copies", "data").mapInArrow(
        split_fn, _PIECE_SCHEMA
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "data", 4 * _TILE_BYTES):
        data, offsets = flatten_bytes(chunk["data"])
        runs = _anchor_runs(data, offsets, length, anchor_length)
        starts, text, piece_to_id = offsets[runs.row] + runs.start, data.tobytes(), {}
        bounds = zip(
            starts.tolist(),
            (starts + runs.n_windows + length - 1).tolist(),
            strict=True,
        )
        piece_ids = np.fromiter(
            (piece_to_id.setdefault(text[a:b], len(piece_to_id)) for a, b in bounds),
            np.int64,
        )
        first_indices = np.unique(piece_ids, return_index=True)[1]
        source_rows = chunk.select([*_ROW_KEY, "start"]).take(runs.row[first_indices])
        yield pa.record_batch(
            {
                **{name: source_rows[name] for name in _ROW_KEY},
                "start": (
                    source_rows["start"].to_numpy() + runs.start[first_indices]
                ).astype(np.int32),
                "anchor": runs.anchor[first_indices],
                "copies": np.bincount(
                    piece_ids, chunk["copies"].to_numpy()[runs.row]
                ).astype(np.int64),
                "data": pa.array(list(piece_to_id), pa.binary()),
            }
        )


def _split_skewed_anchors(
    pieces: DataFrame, length: int, anchor_lengths: list[int], max_pieces: int
) -> DataFrame:
    """Deduplicate the pieces of skewed anchors and re-split them with longer anchors, up to the full window length."""

    def merge_duplicates(df: DataFrame) -> DataFrame:
        location_aggs = [first(name).alias(name) for name in (*_ROW_KEY, "start")]
        return df.groupBy("anchor", "data").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )

    unskewed_dfs = []
    for anchor_length in anchor_lengths:
        skewed = materialized(
            pieces.groupBy("anchor")
            .count()
            .filter(col("count") > max_pieces)
            .select("anchor")
        )
        if not (n_skewed := skewed.count()):
            break
        skewed = broadcast(skewed) if n_skewed <= MAX_BROADCAST_ROWS else skewed
        unskewed_dfs.append(pieces.join(skewed, "anchor", "anti"))
        pieces = materialized(
            merge_duplicates(
                _pieces(
                    merge_duplicates(pieces.join(skewed, "anchor", "semi")),
                    length,
                    anchor_length,
                )
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _find_unique_windows(shard: pa.Table, length: int) -> pa.Table:
    """Find unique windows by sorting the suffixes of a shard's distinct pieces and comparing adjacent suffixes."""
    encoded = shard["data"].combine_chunks().dictionary_encode()
    piece_ids = encoded.indices.to_numpy()
    copies = np.bincount(piece_ids, shard["copies"].to_numpy())
    data, offsets = flatten_bytes(encoded.dictionary)
    n_windows = np.diff(offsets) - length + 1
    suffixes = expand_ranges(offsets[:-1], n_windows)

    windows = sliding_window_view(data, length)
    is_duplicate = np.zeros(len(data), bool)
    prev_suffix = suffixes[:0]
    for bucket in sorted_buckets(data, suffixes):
        order = np.concatenate([prev_suffix, bucket])
        last_bytes = data[order + length - 1]
        candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
        matches = candidates[
            (windows[order[candidates]] == windows[order[candidates + 1]]).all(axis=1)
        ]
        is_duplicate[order[matches]] = is_duplicate[order[matches + 1]] = True
        prev_suffix = order[-1:]

    piece = parent_indices(n_windows)
    is_unique = ~is_duplicate[suffixes] & (copies[piece] == 1)
    unique_starts = suffixes[is_unique]
    piece = piece[is_unique]
    runs = run_offsets(unique_starts + piece - np.arange(len(unique_starts)))
    piece = piece[runs[:-1]]
    row = np.unique(piece_ids, return_index=True)[1][piece]
    start = shard["start"].to_numpy()[row] + unique_starts[runs[:-1]] - offsets[piece]
    return _build_range_table(shard, row, start, start + np.diff(runs))


class _AnchorRuns(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> _AnchorRuns:
    """Return each text's runs of consecutive windows that share the same anchor position."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for tile_start in range(0, len(data) - length + 1, _TILE_BYTES):
        hashes = _substring_hashes(
            data[tile_start : tile_start + _TILE_BYTES + length - 1], anchor_length
        )
        minimizers = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for shift in _doubling_shifts(1, length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        run_starts = run_offsets(minimizers)[:-1]
        starts.append(tile_start + run_starts)
        anchors.append(hashes[minimizers[run_starts].astype(np.uint32)].view(np.int64))
    run_starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    bounds = np.sort(np.concatenate([run_starts, offsets]))
    row = (
        np.minimum(
            np.searchsorted(offsets, bounds[:-1], side="right"), len(offsets) - 1
        )
        - 1
    )
    n_windows = np.minimum(bounds[1:], offsets[row + 1] - length + 1) - bounds[:-1]
    nonempty = np.flatnonzero(n_windows > 0)
    anchor = anchors[np.searchsorted(run_starts, bounds[nonempty], side="right") - 1]
    return _AnchorRuns(
        row[nonempty],
        bounds[nonempty] - offsets[row[nonempty]],
        n_windows[nonempty],
        anchor,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    prefix_length = min(length, 8)
    packed_bytes = np.ndarray(
        len(data) - prefix_length + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=1,
    )
    hashes = (packed_bytes & np.uint64((1 << 8 * prefix_length) - 1)) * _ODD_MULTIPLIER
    for shift in _doubling_shifts(prefix_length, length):
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> np.uint64(29)) + hashes[shift:]
        ) * _ODD_MULTIPLIER
    return hashes


def _doubling_shifts(width: int, final_width: int) -> Iterator[int]:
    """Yield the shifts that grow spans from ``width`` to ``final_width`` by merging them pairwise."""
    while width < final_width:
        yield (shift := min(width, final_width - width))
        width += shift


def _build_range_table(
    source: pa.Table | pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
):
    keys = source.select(_ROW_KEY).take(row)
    return keys.append_column("start", pa.array(start, pa.int32())).append_column(
        "stop", pa.array(stop, pa.int32())
    )


def _ranges_by_row(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("singles")
    )


def _join_unique_ranges(docs: DataFrame, unique_ranges: DataFrame) -> DataFrame:
    """Left-join the unique ranges, using them as the build side of a shuffle hash join to avoid sorting the texts."""
    joined = docs.join(unique_ranges.hint("shuffle_hash"), _ROW_KEY, "left")
    return joined.withColumn("singles", coalesce("singles", array()))


def _range(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _gaps(sorted_ranges: Column, end: Column) -> Column:
    """Return the complement of ``sorted_ranges`` between 0 and ``end``."""
    gaps = zip_with(
        array_prepend(sorted_ranges["stop"], 0),
        array_append(sorted_ranges["start"], end),
        _range,
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def _apply_to_ranges(func: Callable[[Column, Column], Column], parts: str) -> Column:
    """Apply ``func`` to the ``data`` column and the byte ranges in the column named by ``parts``.

    Spark copies a binary column on every read, which would mean once per range. A lambda variable is read in place.
    """
    return transform(array("data"), lambda data: func(data, col(parts)))[0]


def _extract_regions(data: Column, parts: Column) -> Column:
    return transform(
        parts,
        lambda part: struct(
            part["start"].alias("start"), _slice_bytes(data, part).alias("data")
        ),
    )


def _concat_ranges(data: Column, parts: Column) -> Column:
    return array_join(
        transform(parts, lambda part: _slice_bytes(data, part).cast("string")), ""
    )


def _concat_whole_characters(data: Column, parts: Column) -> Column:
    trimmed = transform(
        parts,
        lambda part: _range(
            _snap_to_char_boundary(data, part["start"], 1),
            _snap_to_char_boundary(data, part["stop"], -1),
        ),
    )
    return _concat_ranges(data, trimmed)


def _slice_bytes(data: Column, part: Column) -> Column:
    return substring(data, part["start"] + 1, part["stop"] - part["start"])


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``direction``."""
    candidates = [position + direction * step for step in range(4)]
    is_continuation = [
        substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for offset in candidates
    ]
    return coalesce(
        *(
            when(~flag, offset)
            for flag, offset in zip(is_continuation, candidates, strict=True)
        ),
        position,
    )

"""Utilities for chunking Arrow batches by byte size and indexing variable-length rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanscope.session import ship_library

CHUNK_BYTES = 2 << 20
# Assumed per-row overhead on top of the text size. It bounds the row count of a chunk of very short texts.
ROW_BYTES = 256


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column), lit("")).cast("binary")


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping[str, Iterable]],
    schema: str,
    text_col: Column,
    *other_cols: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only the given columns are serialized to Python.

    ``compute_fn`` gets them as Arrow arrays, about ``CHUNK_BYTES`` of text per call, and returns columns by name.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = (
            compute_fn(*chunk.columns) for chunk in rechunk_batches([batch], "0")
        )
        arrays = (
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(children, fields=fields) for children in arrays]
        )

    result = arrow_udf(compute_in_chunks, return_type)(text_col, *other_cols)
    return df.withColumns({name: result[name] for name in return_type.names})


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of about ``max_bytes`` of the non-null ``column``, regardless of batch boundaries."""

    def split_by_chunk_id() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
            )
            total_bytes = offsets[-1]
            yield from _split_batch_by_key(batch, offsets[:-1] // max_bytes)

    for _, slices in groupby(split_by_chunk_id(), key=itemgetter(0)):
        yield pa.concat_batches([batch for _, batch in slices])


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches by the integer column ``key``. The rows must already be sorted by it."""
    slices = (
        keyed_slice
        for batch in batches
        for keyed_slice in _split_batch_by_key(batch, batch[key].to_numpy())
    )
    for value, group in groupby(slices, key=itemgetter(0)):
        yield value, map(itemgetter(1), group)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts``, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split the flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, stop in pairwise(run_offsets(keys).tolist()):
        yield int(keys[start]), batch.slice(start, stop - start)

"""Shuffle large numbers of small integer records by packing them into one message per destination.

A corpus has about one distinct n-gram for every two words, so one Spark row per n-gram would take several times the
size of the corpus on disk. Instead, the records that one block sends to another are varint-encoded and shuffled as a
single message row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanscope.llm.batches import (
    binary_array,
    group_batches_by_key,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from loanscope.session import ship_library

MESSAGE_SCHEMA = "kind string, block long, sender long, n_records long, payload binary"

# Packing this many values at a time is three times faster because the working arrays fit in the CPU cache.
_TILE_SIZE = 1 << 15


class MessageBlock:
    """The messages received by one block. Records are sorted by ascending sender, then by send order."""

    def __init__(self, block_id: int, messages: pa.Table | None = None):
        self.number = block_id
        self._parcels = messages

    def columns(self, kind: str, n_columns: int) -> np.ndarray:
        """Decode the records of the given ``kind`` into ``n_columns`` columns."""
        messages = self._of(kind)
        records = np.empty(
            (messages["n_records"].to_numpy().sum(), n_columns), np.int64
        )
        data = flatten_bytes(messages["payload"].combine_chunks())[0]
        out = records.reshape(-1)
        while len(data):
            values, n_bytes = _decode_varints(data[: 2 * _TILE_SIZE])
            out[: len(values)] = values
            data, out = data[n_bytes:], out[len(values) :]
        return records.T

    def column(self, kind: str) -> np.ndarray:
        return self.columns(kind, 1)[0]

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender's block id for each record of the given ``kind``."""
        messages = self._of(kind)
        return np.repeat(
            messages["sender"].to_numpy(), messages["n_records"].to_numpy()
        )

    def answers(
        self, kind: str, n_columns: int, request_blocks: np.ndarray
    ) -> np.ndarray:
        """Return one response per record that this block sent to ``request_blocks``, in request order."""
        return (
            self.columns(kind, n_columns)
            .T.take(invert_permutation(stable_order(request_blocks)), axis=0)
            .T
        )

    def send(
        self, kind: str, destinations: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack the records (rows of ``columns``) into one message per destination block."""
        if (destinations[1:] < destinations[:-1]).any():
            order = stable_order(destinations)
            destinations, columns = destinations[order], [
                column[order] for column in columns
            ]
        offsets = run_offsets(destinations)
        return self._pack(kind, destinations[offsets[:-1]], offsets, columns)

    def keep(self, kind: str, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into a message addressed to this block, for use in a later step."""
        return self._pack(
            kind, np.array([self.number]), np.array([0, len(columns[0])]), columns
        )

    def _of(self, kind: str) -> pa.Table:
        kinds = self._parcels["kind"]
        return self._parcels.slice(
            pc.sum(pc.less(kinds, kind)).as_py(), pc.sum(pc.equal(kinds, kind)).as_py()
        )

    def _pack(
        self, kind: str, destinations: np.ndarray, offsets: np.ndarray, columns
    ) -> pa.RecordBatch:
        chunks = [np.empty(0, np.uint8)]
        byte_offsets = np.zeros(len(offsets), np.int64)
        n_bytes = 0
        chunk_size = _TILE_SIZE // max(len(columns), 1)
        for start in range(0, offsets[-1] if columns else 0, chunk_size):
            records = np.stack(
                [
                    column[start : start + chunk_size].astype(np.uint64)
                    for column in columns
                ],
                axis=1,
            )
            data, value_offsets = _encode_varints(records.ravel())
            ends_in_chunk = slice(
                *offsets.searchsorted([start, start + chunk_size], side="right")
            )
            byte_offsets[ends_in_chunk] = (
                n_bytes + value_offsets[(offsets[ends_in_chunk] - start) * len(columns)]
            )
            chunks.append(data)
            n_bytes += len(data)
        return pa.record_batch(
            {
                "kind": pa.repeat(kind, len(destinations)),
                "block": destinations.astype(np.int64),
                "sender": np.full(len(destinations), self.number),
                "n_records": np.diff(offsets),
                "payload": binary_array(np.concatenate(chunks), byte_offsets),
            }
        )


def map_blocks(
    func: Callable[[MessageBlock], Iterable[pa.RecordBatch]],
    *inputs: DataFrame,
    schema=MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle the messages in ``inputs`` by block and apply ``func`` to each block that receives any."""
    ship_library(inputs[0].sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block_batches in group_batches_by_key(batches, "block"):
            yield from func(
                MessageBlock(block_id, pa.Table.from_batches(list(block_batches)))
            )

    messages = reduce(DataFrame.unionByName, inputs).repartition("block")
    return messages.sortWithinPartitions("block", "kind", "sender").mapInArrow(
        process_partition, schema
    )


def map_messages(
    func: Callable[[MessageBlock], Iterable[pa.RecordBatch]], messages: DataFrame
) -> DataFrame:
    """Apply ``func`` like ``map_blocks``, but without a shuffle. Assumes one message per block."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                yield from func(
                    MessageBlock(
                        block_id, pa.Table.from_batches([batch.slice(row_idx, 1)])
                    )
                )

    return messages.mapInArrow(process_partition, MESSAGE_SCHEMA)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(col("kind").isin(*kinds))


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(n_shards)).view(np.int64)


def stable_order(block_ids: np.ndarray) -> np.ndarray:
    """Return the stable argsort of ``block_ids``: the order in which records are packed and responses arrive."""
    return np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the position of each index in ``order``."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as unsigned LEB128: seven bits per byte, low bits first, with the high bit set on all but a value's last byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(sizes)
    if offsets[-1] == len(values):
        return values.astype(np.uint8), offsets
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> np.uint64(7)
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Decode the complete varints in ``data``, returning the values and the number of bytes consumed."""
    if data.max() < 128:
        return data, len(data)
    positions = np.flatnonzero(data < 128)
    data, values = data[: positions[-1] + 1], data[positions].astype(np.int64)
    positions -= 1
    # For the first value, index -1 wraps to the last byte, which has no continuation bit and so stops the backward scan.
    pending = np.flatnonzero(data[positions] > 127)
    positions = positions[pending]
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, len(data)

"""Training data packed into *blocks*: size-bounded groups of rows, binned to one byte per feature.

Each pass is parallelised in two ways. Rows are hashed into blocks and blocks into *shards* (data parallelism), while
learners are assigned to groups called *lanes* (task parallelism). Each partition holds one shard for one lane. A single
model distributes its rows across all cores, and a grid search also distributes its models. More data increases the
number of blocks, never their size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from loanscope.functions.vectors import as_matrix
from loanscope.schema import CLIENT, LABEL
from loanscope.session import checkpoint, ship_library
from loanscope.training.histograms import BinIndex
from loanscope.training.samples import ProfiledSample, feature_rows

# Transferring and merging one shard's histograms takes about as long as aggregating this many rows.
ROWS_PER_HISTOGRAM = 3_000
# At this many rows per shard or more, exchanging histograms is cheaper than replicating blocks to more lanes.
SHARD_ROWS = 500_000
SHARDS_PER_SLOT = 2
MAX_LEARNERS_PER_GROUP = 64

MAX_BLOCK_ROWS = 60_000
# Hashing may slightly overfill a block. The learners' sums are exact up to this size, so larger blocks are split.
_EXACT_SUM_ROWS = 2**16 - 1


@dataclass(frozen=True)
class PartitionLayout:
    n_blocks: int
    n_shards: int
    n_lanes: int

    @property
    def n_partitions(self) -> int:
        return self.n_shards * self.n_lanes

    @classmethod
    def for_work(cls, n_rows: int, n_learners: int, n_slots: int) -> PartitionLayout:
        """Fill task slots with lanes, which exchange no data, if there are enough learners; otherwise use shards."""
        full_shards = math.ceil(n_rows / SHARD_ROWS)
        n_lanes = min(
            n_learners,
            max(n_slots // full_shards, math.ceil(n_learners / MAX_LEARNERS_PER_GROUP)),
        )
        slots_per_lane = max(n_slots // n_lanes, 1)
        n_waves = min(math.ceil(full_shards / slots_per_lane), SHARDS_PER_SLOT)
        max_useful_shards = max(
            math.ceil(math.sqrt(n_rows / ROWS_PER_HISTOGRAM)), full_shards
        )
        n_shards = min(slots_per_lane * n_waves, max_useful_shards)
        return cls(
            n_shards * math.ceil(n_rows / n_shards / MAX_BLOCK_ROWS), n_shards, n_lanes
        )


@dataclass(frozen=True, eq=False)
class Block:
    """Binned rows from one sample. ``keys`` are client ID hashes; ``margins`` are raw scores per boosting learner."""

    sample: int
    shard: int
    lane: int
    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    index: BinIndex
    margins: dict[int, np.ndarray] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.labels)

    def margins_of(self, learner_id: int) -> np.ndarray:
        return (
            self.margins[learner_id]
            if learner_id in self.margins
            else np.zeros(len(self))
        )

    def lots(self, tree_seed: np.uint32) -> np.ndarray:
        """Return a uniform pseudorandom 32-bit integer per row, determined only by the tree seed and client ID."""
        hashes = (self.keys ^ tree_seed) * (tree_seed | np.uint32(1))
        return (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x9E3779B1)


class PackedRows:
    """Training samples, binned and checkpointed once for reuse across fits."""

    def __init__(
        self, df: DataFrame, samples: Sequence[ProfiledSample], layout: PartitionLayout
    ):
        self.spark = df.sparkSession
        self.samples = list(samples)
        self.layout = layout
        bin_edges = [sample.cuts for sample in samples]

        def pack_blocks(key: tuple, group: pa.Table) -> pa.Table:
            sample_id, block_id = (scalar.as_py() for scalar in key)
            features = zip(
                bin_edges[sample_id],
                as_matrix(group["features"], len(bin_edges[sample_id])),
                strict=True,
            )
            columns = {
                "keys": group["key"].to_numpy().astype(np.uint32),
                "labels": group[LABEL].to_numpy().astype(np.uint8),
                "bins": np.array(
                    [
                        np.searchsorted(edges, values, side="right")
                        for edges, values in features
                    ],
                    np.uint8,
                ),
            }
            metadata = {"sample": sample_id, "shard": block_id % layout.n_shards}
            chunks = (
                slice(start, start + _EXACT_SUM_ROWS)
                for start in range(0, len(group), _EXACT_SUM_ROWS)
            )
            blocks = [
                metadata
                | {
                    name: values[..., chunk].tobytes()
                    for name, values in columns.items()
                }
                for chunk in chunks
            ]
            return pa.Table.from_pylist(blocks)

        ship_library(self.spark)
        self._blocks = checkpoint(
            feature_rows(df, samples)
            .selectExpr(
                "*",
                f"pmod(hash({CLIENT}), {layout.n_blocks}) AS block",
                f"xxhash64({CLIENT}) AS key",
            )
            .drop(CLIENT)
            .repartition(layout.n_partitions, "sample", "block")
            .groupBy("sample", "block")
            .applyInArrow(
                pack_blocks,
                "sample long, shard long, keys binary, labels binary, bins binary",
            )
        )

    def deal(self, lanes_by_sample: Sequence[Sequence[int]]) -> RDD[Block]:
        """Replicate each block to every lane that uses its sample, partitioned by shard and lane."""
        bin_counts = [sample.bin_counts for sample in self.samples]

        def unpack_block(row: Row) -> Block:
            keys = np.frombuffer(row["keys"], np.uint32)
            labels = np.frombuffer(row.labels, np.uint8)
            bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels))
            return Block(
                row.sample,
                row.shard,
                row.lane,
                keys,
                labels,
                bins,
                BinIndex(bins, bin_counts[row.sample]),
            )

        lane_arrays_sql = ", ".join(
            f"array({', '.join(map(str, lanes))})" for lanes in lanes_by_sample
        )
        partition_id = expr(f"int(shard * {self.layout.n_lanes} + lane)")
        replicated_df = self._blocks.withColumn(
            "lane", expr(f"explode(array({lane_arrays_sql})[sample])")
        )
        return replicated_df.repartitionById(
            self.layout.n_partitions, partition_id
        ).rdd.map(unpack_block)

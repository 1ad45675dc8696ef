"""Streaming file sources for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscope.schema import REQUEST, TABLE_TYPES, to_ddl
from loanscope.session import ship_library
from loanscope.sources.tables import table_location


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing and new Parquet files using its declared schema. The table may be a single file."""
    location = table_location(spark, data_dir, table)
    # By default, the file source skips files modified more than a week before the newest file it has seen.
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table])).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source only accepts directories and globs, so read a single file through a glob matching only that file.
    single_file_glob = location.path.removesuffix(".parquet") + "[.]parquet"
    return reader.parquet(single_file_glob if location.is_file() else location.path)


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ID, however late the duplicates arrive. Select the required columns before calling.

    No watermark is used, as it would drop late requests or miss late duplicates; the state holds one key per request.
    Streaming deduplication shuffles every row by key, so each Arrow batch is deduplicated locally first. This keeps a
    repeatedly redelivered request from skewing a single task.
    """
    ship_library(requests_df.sparkSession)
    return requests_df.mapInArrow(
        _deduplicate_within_batches, requests_df.schema
    ).dropDuplicates([REQUEST])


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch[REQUEST].to_numpy(), return_index=True)
        yield batch.take(first_indices)

"""Checkpointed streaming sinks that resume after a restart without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import small_table

# State grows with the number of requests, so store it in RocksDB instead of on the heap. Session settings take priority.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run every ``interval`` (e.g. '1 minute') until stopped, or use ``availableNow`` if unset."""

    interval: str | None = None
    max_files_per_batch: int | None = None


def append_stream(
    folder: OutputFolder,
    name: str,
    df: DataFrame,
    trigger: Pace,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. The sink's metadata log ensures exactly-once writes."""
    location = folder.location / name
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", location.path)
    )
    _run_query(writer, folder, name, trigger)
    return folder.spark.read.schema(df.schema).parquet(location.path)


def upsert_stream(
    folder: OutputFolder, name: str, df: DataFrame, keys: list[str], trigger: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a keyed table, and return the table.

    Upserts are idempotent, so replaying a micro-batch after a failure is safe.
    """
    table = KeyedTable(folder, name, keys)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _run_query(writer, folder, name, trigger)
    return table.read() if table.exists() else small_table(folder.spark, [], df.schema)


def _run_query(
    writer: DataStreamWriter, folder: OutputFolder, name: str, trigger: Pace
) -> None:
    writer = writer.option(
        "checkpointLocation", (folder.location / f"{name}_checkpoint").path
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    conf = folder.spark.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()

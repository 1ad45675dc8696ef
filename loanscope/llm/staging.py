"""Stage intermediate results in the shared work directory, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscope.session import checkpoint, new_work_subdir
from loanscope.sources.files import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A scratch table row can be several megabytes, so the writer must check the row group size frequently.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialized(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete upstream shuffle files, limiting a job's disk usage to that of its largest step."""
    with _shuffle_cleanup(rows.sparkSession):
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return checkpoint(rows.select("*"))


def fetched(rows: DataFrame) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table and delete upstream shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        return rows.select("*").toArrow()


def join_totals(rows: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
    """Join ``rows`` with an aggregate on ``join_key``.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, so ``totals`` is checkpointed.
    """
    return rows.join(materialized(totals).hint("shuffle_hash"), join_key)


class ScratchTables:
    """Temporary tables for an iterative job, stored in a new directory that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = ScratchFolder(spark, new_work_subdir(spark, purpose).path)
        self._tables: dict[str, ScratchFolder] = {}
        self._serial = count()

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def save(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. Replaces any previous table ``name``, which ``rows`` may read."""
        table_dir = ScratchFolder(
            self._spark, f"{self._folder}/{name}-{next(self._serial)}"
        )
        with _shuffle_cleanup(self._spark):
            rows.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
                table_dir.path
            )
        if name in self._tables:
            self._tables[name].remove()
        self._tables[name] = table_dir
        return self._spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

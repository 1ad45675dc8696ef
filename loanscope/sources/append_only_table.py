"""An append-only Parquet table with immutable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanscope.sources.outputs import OutputFolder
from loanscope.sources.versions import is_finished, save_with_success_marker

_RUN = "run"


class AppendOnlyTable:
    """A table where each append writes to ``run=<number>/<partition_by>=<value>`` and is visible only once committed.

    An interrupted append therefore adds no rows. Concurrent writers are not supported.
    """

    def __init__(self, folder: OutputFolder, name: str, partition_by: str):
        self._location = folder.location / name
        self._partition_by = partition_by
        runs = [
            child
            for child in self._location.children()
            if child.name.startswith(f"{_RUN}=")
        ]
        self._last_number = max(
            (int(run.name.partition("=")[2]) for run in runs), default=0
        )
        self._finished = [run.path for run in runs if is_finished(run)]

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not already in the table."""
        return (
            df.join(self._read(df.select(key).schema), key, "left_anti")
            if self._finished
            else df
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the full table."""
        self._last_number += 1
        run = self._location / f"{_RUN}={self._last_number}"
        self._finished.append(
            save_with_success_marker(
                df.write.format("parquet").partitionBy(self._partition_by), run
            ).path
        )
        return self._read(df.schema)

    def _read(self, schema: StructType) -> DataFrame:
        reader = self._location.spark.read.schema(schema).option(
            "basePath", self._location.path
        )
        return reader.parquet(*self._finished).select(*schema.names)

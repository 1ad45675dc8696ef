"""Versioned storage for job output tables and reports.

Each write creates a new version directory, such as ``<output>/<name>/v000001``, and readers use the latest committed
version. A rerun therefore replaces earlier output atomically, and an interrupted run leaves it readable. Old versions
are never deleted; retention is left to the storage owner.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import run_concurrently, new_work_subdir
from loanscope.sources.files import Location
from loanscope.sources.tables import materialize_report
from loanscope.sources.versions import (
    SUCCESS_MARKER_OPTION,
    Versions,
    write_success_marker,
)

if TYPE_CHECKING:
    from pyspark.ml.util import MLWritable


class OutputFolder:
    """The output directory for a job's named tables and reports."""

    def __init__(self, spark: SparkSession, path: str | Location | None = None):
        self.spark = spark
        self.location = (
            Location(spark, path) if path else new_work_subdir(spark, "output")
        )

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.location / name)

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return Versions(self.location / name).newest() is not None

    def current(self, name: str) -> Location:
        """Return the directory of the latest committed version of ``name``."""
        latest = Versions(self.location / name).newest()
        if latest is None:
            raise FileNotFoundError(f"{self.location} holds no finished {name}")
        return latest

    def pin(self, name: str, value: str) -> None:
        """Record a value that these outputs depend on, failing if an earlier run pinned a different one."""
        versions = Versions(self.location / name)
        if (latest := versions.newest()) is None:
            target = versions.next()
            (target / "value.txt").write_bytes(value.encode())
            write_success_marker(target)
        elif (pinned := (latest / "value.txt").read_bytes().decode()) != value:
            raise ValueError(
                f"{self.location} was begun with the {name} {pinned}, not {value}; use a new folder"
            )

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        target = Versions(self.location / name).add(
            df.write.format("parquet").partitionBy(*partition_by)
        )
        return (
            self.spark.read.schema(df.schema).parquet(target.path).select(*df.columns)
        )

    def write_table_in_parts(self, name: str, batches: Iterable[DataFrame]) -> None:
        """Write ``batches`` sequentially to one Parquet table, committing after the last batch."""
        target = Versions(self.location / name).next()
        for batch in batches:
            batch.write.mode("append").option(SUCCESS_MARKER_OPTION, False).parquet(
                target.path
            )
        write_success_marker(target)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name).path)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        separator: str = ",",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table of any size as UTF-8 CSV files, each with a header."""
        writer = df.write.format("csv").options(
            header=True, sep=separator, encoding="UTF-8", escape='"'
        )
        Versions(self.location / name).add(writer.partitionBy(*partition_by))

    def write_report(
        self,
        name: str,
        report: DataFrame,
        separator: str = ",",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize a small report, write it as one CSV file (or one per partition value), and return it.

        Row order is preserved, and array columns are serialized as JSON.
        """
        report = materialize_report(report)
        exprs = [
            f"to_json(`{c}`) AS `{c}`" if dtype.startswith("array") else f"`{c}`"
            for c, dtype in report.dtypes
        ]
        self.write_csv(
            name, report.selectExpr(*exprs).coalesce(1), separator, partition_by
        )
        return report

    def write_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize and write several reports concurrently, and return them by name."""
        writes = (
            partial(self.write_report, name, report) for name, report in reports.items()
        )
        return dict(zip(reports, run_concurrently(self.spark, *writes), strict=True))

    def write_ml_model(self, name: str, model: MLWritable) -> Location:
        """Save a Spark ML model and return the directory to load it from."""
        target = Versions(self.location / name).next()
        model.save(target.path)
        write_success_marker(target)
        return target

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small DataFrame as a single JSON Lines file and return a DataFrame backed by that file."""
        writer = df.coalesce(1).write.format("json").option("ignoreNullFields", False)
        return self.spark.read.schema(df.schema).json(
            Versions(self.location / name).add(writer).path
        )

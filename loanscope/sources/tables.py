"""Input table readers and helpers for moving small tables between Spark and the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanscope.schema import INPUTS, TABLE_TYPES, to_ddl, require_columns
from loanscope.session import task_slots
from loanscope.sources.files import Location
from loanscope.sources.versions import Versions

MAX_SMALL_ROWS = 2_000_000
SMALL_TABLE_BYTES = 64 << 20


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Resolve a table to ``<name>.parquet`` in ``data_dir``, falling back to its latest committed version there."""
    default = Location(spark, data_dir) / f"{name}.parquet"
    return (
        default
        if default.exists()
        else Versions(Location(spark, data_dir) / name).newest() or default
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate required columns and cast them to their declared types. Extra columns are kept."""
    declared_types = TABLE_TYPES[name]
    df = require_columns(
        spark.read.parquet(table_location(spark, data_dir, name).path),
        declared_types,
        name,
    )
    casts = {
        column: _cast_to_declared_type(column, actual_type, declared_types[column])
        for column, actual_type in df.dtypes
        if declared_types.get(column, actual_type) != actual_type
    }
    return df.withColumns(casts) if casts else df


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Small tables have too few row groups to use every core. Large tables are returned unchanged.
    """
    # Keep the file list in the JVM, since a large table can have millions of files.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    sizes = (Location.of_uri(spark, file).size() for file in files)
    is_small = 0 < len(files) < task_slots(spark) and sum(sizes) <= SMALL_TABLE_BYTES
    return df.repartition(task_slots(spark), key) if is_small else df


def read_input_fields(spark: SparkSession, data_dir: str) -> list[Row]:
    """Read the valid range, unit and description of the ten application form fields, in ``INPUTS`` order."""
    location = table_location(spark, data_dir, "input_fields")
    fields_df = spark.read.schema(to_ddl(TABLE_TYPES["input_fields"])).parquet(
        location.path
    )
    rules_df = fields_df.where(fields_df.field_name.isin(*INPUTS)).dropna(
        subset=["lowest", "highest", "is_required"]
    )
    fields = rules_df.limit(len(INPUTS) + 1).collect()
    if sorted(field.field_name for field in fields) != sorted(INPUTS):
        raise ValueError(
            f"input_fields must hold exactly one complete rule for each of: {', '.join(INPUTS)}"
        )
    return sorted(fields, key=lambda field: INPUTS.index(field.field_name))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with ``rows`` embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small(df: DataFrame, limit: int = MAX_SMALL_ROWS) -> pa.Table:
    """Collect a bounded-size aggregate to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"expected at most {limit} rows with columns {', '.join(table.column_names)}"
        )
    return table


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Materialize a small report, preserving row order, so writing and returning it do not rescan the source."""
    return report_df.sparkSession.createDataFrame(
        collect_small(report_df), report_df.schema
    )


def _cast_to_declared_type(column: str, actual_type: str, declared_type: str) -> Column:
    if actual_type == "timestamp_ntz":
        # Treat timestamps without a time zone as UTC. A plain cast would use the session time zone.
        return expr(
            f"timestamp_micros(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {column}))"
        )
    return col(column).cast(declared_type)

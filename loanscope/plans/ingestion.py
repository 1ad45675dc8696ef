"""Jobs that ingest CSV deliveries and maintain the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanscope.operators import history
from loanscope.schema import APPLICANT_TYPES, CLIENT
from loanscope.session import cached, run_concurrently
from loanscope.sources.deliveries import (
    ACCEPTED,
    accepted_rows,
    parse_deliveries,
    parse_history,
    read_delivery_lines,
    rejected_lines,
)
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_table, repartition_if_small


def ingest_lines(lines: DataFrame, folder: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines once, then write and return the ``accepted`` and ``quarantine`` tables."""
    with cached(parse_deliveries(repartition_if_small(lines, "line_id"))) as parsed:
        accepted, quarantine = run_concurrently(
            folder.spark,
            lambda: folder.write_table("accepted", accepted_rows(parsed)),
            lambda: folder.write_table("quarantine", rejected_lines(parsed)),
        )
    return accepted, quarantine


def ingest_applicant_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Ingest CSV deliveries into a typed table, and quarantine malformed lines.

    Reads the files in the ``deliveries`` folder if given, otherwise the ``applicant_lines`` table. Returns every data
    line with its status and, if the status is 'ok', its parsed values.
    """
    accepted, quarantine = ingest_lines(
        _load_delivery_lines(spark, data_dir, deliveries), OutputFolder(spark, output)
    )
    all_lines = accepted.withColumn("status", lit(ACCEPTED)).unionByName(
        quarantine, allowMissingColumns=True
    )
    return all_lines.select("line_id", "file_name", "status", *APPLICANT_TYPES)


def load_history_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a CSV file or folder of labelled history without ids into the ``applicants`` table, adding surrogate keys.

    Ids are assigned to data lines sequentially from 1, ordered by file name and line position, so they are stable
    across reruns. Malformed lines go to ``quarantine``. The output folder can be used as ``data_dir`` for other jobs.
    """
    folder = OutputFolder(spark, output)
    with cached(parse_history(read_delivery_lines(spark, str(data_dir)))) as parsed:
        folder.write_table("quarantine", rejected_lines(parsed))
        return folder.write_table(
            "applicants", accepted_rows(parsed).select(*APPLICANT_TYPES)
        )


def applicants_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Upsert accepted deliveries into the keyed table ``history``: insert new clients and replace existing ones.

    The first run initialises the history from ``applicants``. Returns the history with each row's merge action
    relative to ``applicants``.
    """
    folder = OutputFolder(spark, output)
    applicants = read_table(spark, data_dir, "applicants")
    history_table = KeyedTable(folder, "history", [CLIENT])
    (accepted, _), _ = run_concurrently(
        spark,
        lambda: ingest_lines(_load_delivery_lines(spark, data_dir, deliveries), folder),
        lambda: history.start_history(history_table, applicants),
    )
    history.merge_deliveries(history_table, accepted)
    return history.with_merge_action(history_table.read(), applicants)


def drop_duplicate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by label and inputs, keeping the row with the lowest id."""
    return history.without_duplicates(read_table(spark, data_dir, "applicants"))


def _load_delivery_lines(
    spark: SparkSession, data_dir: str, deliveries: str | None
) -> DataFrame:
    return (
        read_delivery_lines(spark, deliveries)
        if deliveries
        else read_table(spark, data_dir, "applicant_lines")
    )

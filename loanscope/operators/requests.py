"""Credit request log operations: deduplication, validation, and change tracking between a client's submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import lag, lead, lit, max_by, struct

from loanscope.functions.validation import validation_errors, is_valid
from loanscope.operators.joins import find_hot_keys
from loanscope.operators.running import RANGE_ID, partition_by_range
from loanscope.schema import CLIENT, INPUTS, REQUEST


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request id. Redeliveries are exact duplicates; each task drops its own before the shuffle."""
    return requests.dropDuplicates([REQUEST])


def valid_requests(requests: DataFrame, fields: Sequence[Row]) -> DataFrame:
    """Return the deduplicated requests that pass the form's validation rules."""
    return distinct_requests(requests.filter(is_valid(fields)))


def invalid_requests(requests: DataFrame, fields: Sequence[Row]) -> DataFrame:
    """Return the deduplicated requests that fail validation, with all their errors in an added ``reasons`` column."""
    return distinct_requests(requests.filter(~is_valid(fields))).withColumn(
        "reasons", validation_errors(fields)
    )


def input_changes(requests: DataFrame) -> DataFrame:
    """Return one row for each input that changed since the same client's previous request.

    Requests are compared in a window partitioned by client. To limit skew, hot keys such as shared accounts are further
    partitioned into periods. Other clients need no deduplication: a duplicate sorts next to its original and produces
    no changes.
    """
    with_client = requests.filter(f"{CLIENT} IS NOT NULL")
    submissions = with_client.selectExpr(
        CLIENT, REQUEST, "usuario", "unix_micros(submitted_at) AS micros", *INPUTS
    )
    hot_clients = find_hot_keys(submissions, CLIENT)
    non_skewed = submissions.join(hot_clients, CLIENT, "left_anti").selectExpr(
        "*", f"0 AS {RANGE_ID}", "false AS is_carried"
    )
    with_periods = non_skewed.unionByName(
        _assign_periods(submissions.join(hot_clients, CLIENT, "left_semi"))
    )

    period_window = Window.partitionBy(CLIENT, RANGE_ID).orderBy("micros", REQUEST)
    with_previous = with_periods.withColumn(
        "previous", lag(struct(REQUEST, "micros", *INPUTS)).over(period_window)
    )
    stack_args = ", ".join(
        f"'{name}', double(previous.{name}), double({name})" for name in INPUTS
    )
    return (
        with_previous.filter("previous IS NOT NULL AND NOT is_carried")
        .selectExpr(
            "*",
            f"stack({len(INPUTS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            REQUEST,
            "field_name",
            CLIENT,
            "usuario",
            f"previous.{REQUEST} AS previous_request_id",
            "(micros - previous.micros) DIV 1000000 AS seconds_since",
            "old_value",
            "new_value",
        )
    )


def _assign_periods(submissions: DataFrame) -> DataFrame:
    """Range-partition submissions into periods of similar size.

    A client's last request in each period is copied into that client's next period. A period boundary may fall between
    two requests with the same timestamp.
    """
    partitioned = partition_by_range(
        distinct_requests(submissions), CLIENT, "micros", REQUEST
    )
    last_request = max_by(
        struct(*submissions.columns), struct("micros", REQUEST)
    ).alias("last")
    next_period = lead(RANGE_ID).over(Window.partitionBy(CLIENT).orderBy(RANGE_ID))
    carried_forward = (
        partitioned.groupBy(CLIENT, RANGE_ID)
        .agg(last_request)
        .select("last", next_period.alias(RANGE_ID))
        .filter(f"{RANGE_ID} IS NOT NULL")
        .selectExpr("last.*", RANGE_ID, "true AS is_carried")
    )
    return partitioned.withColumn("is_carried", lit(False)).unionByName(carried_forward)

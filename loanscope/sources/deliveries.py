"""Ingestion of applicant CSV files.

Column order and count vary between deliveries, so each line is parsed using its own file's header.
Each line is an independent row, so a single large file can be parsed by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, monotonically_increasing_id, row_number

from loanscope.operators.joins import join_lookup
from loanscope.operators.running import partition_by_range, running_sums
from loanscope.schema import (
    APPLICANT_TYPES,
    CLIENT,
    INPUTS,
    LABEL,
    OPTIONAL_INPUTS,
    TABLE_TYPES,
    to_ddl,
    require_columns,
)
from loanscope.session import checkpoint

ACCEPTED = "ok"
HISTORY_COLUMNS = (LABEL, *INPUTS)

# Characters to trim (space, carriage return and byte-order mark), as a SQL literal.
_PADDING = "' \\r\N{ZERO WIDTH NO-BREAK SPACE}'"
# Matches a field and its trailing comma. Commas inside quotes are not delimiters.
_QUOTED_FIELD = r"""r'((?:"[^"]*+"|[^,"]++|")*+),'"""
_INTEGER = r"r'\A-?[0-9]+\z'"
_DECIMAL = r"r'\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'"


def read_applicant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trusted CSV files, failing unless they match the applicant schema exactly, including column order."""
    return spark.read.csv(
        path,
        schema=to_ddl(APPLICANT_TYPES),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV files as raw lines with ``line_id``, ``file_name`` and ``line_text`` columns.

    Delivery order is defined by file path. A line's ID is its input split's byte offset across all files plus its
    row number in that split, so IDs increase in delivery order without any task having to read a whole file. The
    files must not be compressed.
    """
    file_name = expr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name"
    )
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(
        file_name,
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    files = partition_by_range(
        spark.read.format("binaryFile").load(path).select(file_name, "length"),
        "file_name",
    )
    file_offsets = running_sums(files, [], ["file_name"], ["length"]).selectExpr(
        "file_name", "length_before AS start"
    )
    split_window = Window.partitionBy("file_name", "split_start").orderBy("read_order")
    indexed_lines = lines.withColumn(
        "place", col("split_start") + row_number().over(split_window)
    )
    return join_lookup(
        indexed_lines, file_offsets, "file_name", spread_by="place"
    ).selectExpr("start + place AS line_id", "file_name", "line_text")


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_deliveries``, for files that have no ID column and may contain quoted fields.

    Each line's client ID is its row number across all data lines. Raises if a header lacks the label or an input.
    """
    lines = checkpoint(lines.filter(f"btrim(line_text, {_PADDING}) != ''"))
    invalid_layouts = _file_layouts(lines, HISTORY_COLUMNS, is_quoted=True).filter(
        "array_contains(places, -1)"
    )
    if layout := invalid_layouts.orderBy("file_name").first():
        missing = [
            name
            for name, index in zip(HISTORY_COLUMNS, layout.places, strict=True)
            if index < 0
        ]
        raise ValueError(f"{layout.file_name} lacks the columns {', '.join(missing)}")
    parsed = partition_by_range(
        parse_deliveries(lines, HISTORY_COLUMNS, is_quoted=True).selectExpr(
            "*", "1L AS n"
        ),
        "line_id",
    )
    numbered = running_sums(parsed, [], ["line_id"], ["n"]).withColumn(
        CLIENT, col("n_before") + 1
    )
    return numbered.select(
        "line_id", "file_name", "status", "line_text", *APPLICANT_TYPES
    )


def parse_deliveries(
    lines: DataFrame,
    columns: Sequence[str] = tuple(APPLICANT_TYPES),
    is_quoted: bool = False,
) -> DataFrame:
    """Parse each non-blank data line into a ``status`` plus typed values if valid, or the raw text if not.

    The status is the first that applies: 'missing_column' (the header lacks an applicant column), 'field_count'
    (the line and header have different field counts), 'bad_value', 'ok'. Value ranges are not validated here.
    """
    require_columns(lines, TABLE_TYPES["applicant_lines"], "delivery lines")
    records = (
        join_lookup(
            lines,
            _file_layouts(lines, columns, is_quoted),
            "file_name",
            spread_by="line_id",
        )
        .filter(f"line_id > header_id AND btrim(line_text, {_PADDING}) != ''")
        .selectExpr(
            "line_id",
            "file_name",
            "line_text",
            "width",
            "places",
            f"{_fields('line_text', is_quoted)} fields",
        )
    )
    raw_values = records.selectExpr(
        *("line_id", "file_name", "line_text"),
        "CASE WHEN array_contains(places, -1) THEN 'missing_column'"
        "     WHEN size(fields) != width THEN 'field_count' END AS shape_problem",
        *(
            f"{_trim_field_sql(f'get(fields, places[{i}])', is_quoted)} AS {name}_text"
            for i, name in enumerate(columns)
        ),
    )
    typed = raw_values.selectExpr(
        "*", *(f"{_parse_number_sql(name)} AS {name}" for name in columns)
    )
    parseable_sql = " AND ".join(_is_parseable_sql(name) for name in columns)
    validated = typed.selectExpr(
        "*",
        f"coalesce(shape_problem, if({parseable_sql}, '{ACCEPTED}', 'bad_value')) AS status",
    )
    return validated.selectExpr(
        *("line_id", "file_name", "status"),
        f"if(status = '{ACCEPTED}', NULL, line_text) AS line_text",
        *(f"if(status = '{ACCEPTED}', {name}, NULL) AS {name}" for name in columns),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == ACCEPTED).select(
        "line_id", "file_name", *APPLICANT_TYPES
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") != ACCEPTED).select(
        "line_id", "file_name", "status", "line_text"
    )


def _file_layouts(
    lines: DataFrame, columns: Sequence[str], is_quoted: bool
) -> DataFrame:
    """Return each file's header line ID, field count, and the index of each of ``columns`` (-1 if missing)."""
    headers = lines.groupBy("file_name").agg(
        expr("min(line_id) AS header_id"), expr("min_by(line_text, line_id) AS header")
    )
    names_sql = f"transform({_fields('header', is_quoted)}, name -> {_trim_field_sql('name', is_quoted)})"
    parsed_headers = headers.selectExpr("*", f"{names_sql} AS names")
    indices_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in columns
    )
    return parsed_headers.selectExpr(
        "file_name",
        "header_id",
        "size(names) AS width",
        f"array({indices_sql}) AS places",
    )


def _fields(line_col: str, is_quoted: bool) -> str:
    unquoted_sql = f"split({line_col}, ',')"
    quoted_sql = f"regexp_extract_all({line_col} || ',', {_QUOTED_FIELD})"
    return (
        f"""if(contains({line_col}, '"'), {quoted_sql}, {unquoted_sql})"""
        if is_quoted
        else unquoted_sql
    )


def _trim_field_sql(field: str, is_quoted: bool) -> str:
    return (
        f"""btrim({field}, {_PADDING} || '"')"""
        if is_quoted
        else f"btrim({field}, {_PADDING})"
    )


def _parse_number_sql(name: str) -> str:
    sql_type = APPLICANT_TYPES[name]
    pattern = _DECIMAL if sql_type == "double" else _INTEGER
    return f"if({name}_text RLIKE {pattern}, try_cast({name}_text AS {sql_type}), NULL)"


def _is_parseable_sql(name: str) -> str:
    if name == LABEL:
        return f"{name} IN (0, 1)"
    is_number = (
        f"abs({name}) < double('inf')"
        if APPLICANT_TYPES[name] == "double"
        else f"{name} IS NOT NULL"
    )
    return (
        f"({is_number} OR {name}_text IN ('', 'NA'))"
        if name in OPTIONAL_INPUTS
        else is_number
    )

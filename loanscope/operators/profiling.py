"""Data quality checks on labelled historical data: completeness, duplicates, implausible values and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from loanscope.functions.arithmetic import percent, safe_divide
from loanscope.schema import INPUTS, LABEL
from loanscope.sources.tables import small_table

# Rules that flag implausible values for a loan applicant, as (column, comparison, bound).
DOMAIN_RULES = (
    ("idade", "<", 16),
    ("idade", ">", 100),
    ("renda_mensal", ">", 500_000),
    ("dependentes", "<", 0),
    ("dependentes", ">", 10),
    ("uso_limite_rotativo", ">", 1),
    ("uso_limite_rotativo", ">", 2),
    ("razao_divida", ">", 5),
    ("razao_divida", ">", 10),
    ("financiamentos_imobiliarios", ">", 10),
    ("atrasos_30_59_dias", "<", 0),
    ("atrasos_60_89_dias", "<", 0),
    ("atrasos_90_mais_dias", "<", 0),
)


def table_shape(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def data_dictionary(applicants_df: DataFrame, fields: Sequence[Row]) -> DataFrame:
    """Return the data type, role, unit and description of every column."""
    metadata = {
        field.field_name: ("input", field.unit, field.meaning) for field in fields
    }
    metadata[LABEL] = (
        "label",
        None,
        "1 if a payment was 90 or more days late within two years, else 0",
    )
    entries = [
        (name, dtype, *metadata.get(name, ("other", None, None)))
        for name, dtype in applicants_df.dtypes
    ]
    schema = (
        "column_name string, data_type string, role string, unit string, meaning string"
    )
    return small_table(applicants_df.sparkSession, entries, schema)


def class_balance(applicants_df: DataFrame) -> DataFrame:
    """Compute class counts, the payer-to-defaulter ratio and the baseline accuracy of always predicting no default."""
    counts_df = applicants_df.selectExpr(
        f"count_if({LABEL} = 0) AS payers", f"count_if({LABEL} = 1) AS defaulters"
    )
    classes_df = counts_df.selectExpr(
        "*",
        "stack(2, 0, payers, payers >= defaulters, 1, defaulters, defaulters > payers)"
        f" AS ({LABEL}, n_rows, is_majority)",
    )
    return classes_df.filter("n_rows > 0").select(
        LABEL,
        "n_rows",
        percent("n_rows", "payers + defaulters").alias("share_pct"),
        "is_majority",
        safe_divide("payers", "defaulters").alias("payers_per_defaulter"),
        percent("payers", "payers + defaulters").alias("baseline_accuracy_pct"),
    )


def completeness(applicants_df: DataFrame) -> DataFrame:
    """Return a one-row summary of rows with nulls and duplicate rows, based on the label and input columns."""
    columns = [LABEL, *INPUTS]
    counts_df = applicants_df.groupBy(*columns).agg(expr("count(*) AS copies"))
    has_null = " OR ".join(f"{name} IS NULL" for name in columns)
    totals_df = counts_df.selectExpr(
        "coalesce(sum(copies), 0) AS n_rows",
        f"coalesce(sum(if({has_null}, copies, 0)), 0) AS n_incomplete",
        "coalesce(sum(copies - 1), 0) AS n_duplicates",
        "coalesce(max(copies), 0) AS largest_group",
    )
    return totals_df.select(
        "n_rows",
        expr("n_rows - n_incomplete AS n_complete"),
        "n_incomplete",
        percent("n_incomplete", "n_rows").alias("incomplete_pct"),
        "n_duplicates",
        percent("n_duplicates", "n_rows").alias("duplicates_pct"),
        "largest_group",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, highest count first."""
    counts_df = df.selectExpr(
        "count(*) AS n_rows", *(f"count_if(`{c}` IS NULL) AS `{c}`" for c in df.columns)
    )
    unpivoted_df = counts_df.unpivot(
        "n_rows", df.columns, "column_name", "n_null"
    ).filter("n_null > 0")
    null_rates_df = unpivoted_df.select(
        "column_name", "n_null", percent("n_null", "n_rows").alias("null_pct")
    )
    return null_rates_df.orderBy(desc("n_null"), "column_name")


def rule_violation_counts(
    applicants_df: DataFrame, rules: Sequence[tuple[str, str, int]] = DOMAIN_RULES
) -> DataFrame:
    """Count the applicants that violate each rule in a single pass. Nulls do not count as violations."""
    violations_sql = ", ".join(
        f"struct('{name}' AS column_name, '{comparison}' AS comparison, {bound} AS bound,"
        f" count_if({name} {comparison} {bound}) AS n_rows)"
        for name, comparison, bound in rules
    )
    totals_df = applicants_df.selectExpr(
        f"array({violations_sql}) AS rules", "count(*) AS n_all"
    )
    violations_df = totals_df.selectExpr("inline(rules)", "n_all")
    return violations_df.withColumn("share_pct", percent("n_rows", "n_all")).drop(
        "n_all"
    )

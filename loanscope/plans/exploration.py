"""Exploratory analysis of the labelled history: data quality, distributions and default rates by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from loanscope.functions.segments import age_band, has_code
from loanscope.operators import distributions, profiling, segments
from loanscope.operators.quantiles import unpivot_values
from loanscope.schema import CLIENT, DELAYS, INCOME, INPUTS, LABEL, REQUEST
from loanscope.session import cached, run_concurrently
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import read_input_fields, read_table, repartition_if_small

PLOTTED_COLUMNS = ("idade", "uso_limite_rotativo", "razao_divida", *DELAYS)
INVESTIGATED_CODE = 98


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def profile_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full data-quality report, and return the profile of each column's nulls, spread and outliers.

    The profile, histograms and box plots all reuse the same cached value counts.
    """
    folder = OutputFolder(spark, output)
    applicants = _read_applicants(spark, data_dir)
    fields = read_input_fields(spark, data_dir)
    units = {LABEL: None, **{field.field_name: field.unit for field in fields}}
    table_reports = {
        "completeness": profiling.completeness(applicants),
        "shape": profiling.table_shape(applicants),
        "dictionary": profiling.data_dictionary(applicants, fields),
        "class_balance": profiling.class_balance(applicants),
        "rule_violations": profiling.rule_violation_counts(applicants),
    }
    with cached(distributions.frequencies(applicants, list(units))) as value_counts:
        plot_counts = value_counts.filter(col("series").isin(*PLOTTED_COLUMNS))
        profile, *_ = run_concurrently(
            spark,
            lambda: folder.write_report(
                "column_profile", distributions.column_profile(value_counts, units)
            ),
            lambda: folder.write_report(
                "histograms",
                distributions.histograms(plot_counts).orderBy("column_name", "bin"),
            ),
            lambda: folder.write_report(
                "box_plots", distributions.box_plots(plot_counts)
            ),
            lambda: folder.write_reports(table_reports),
        )
    return profile


def missing_income_and_code_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the default rates of applicants with missing income, or with system code 98, against the rest.

    Also writes supporting reports on the code: notable delay values, overlap between columns, and example rows.
    """
    applicants = _read_applicants(spark, data_dir)
    segment_filters = {
        "income_missing": col(INCOME).isNull(),
        f"code_{INVESTIGATED_CODE}": has_code(INVESTIGATED_CODE),
    }
    reports = {
        "segments": segments.segments_against_rest(applicants, segment_filters),
        "delay_values": segments.notable_delay_values(applicants).orderBy(
            "column_name", "delay_value"
        ),
        "code_overlap": segments.code_overlap(applicants, [INVESTIGATED_CODE]),
        "code_patterns": segments.code_patterns(
            applicants, [INVESTIGATED_CODE]
        ).orderBy(desc("n_rows"), "legend"),
        "code_examples": segments.code_examples(applicants, INVESTIGATED_CODE),
    }
    return OutputFolder(spark, output).write_reports(reports)["segments"]


def delay_bucket_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report volume, default rate and lift per bucket of each delay column, and write each one's rank correlation."""
    applicants = _read_applicants(spark, data_dir)
    reports = {
        "delay_buckets": segments.delay_buckets(applicants).orderBy(
            "column_name", "bucket_order", "bucket"
        ),
        "delay_correlations": segments.delay_correlations(applicants).orderBy(
            "ranking"
        ),
    }
    return OutputFolder(spark, output).write_reports(reports)["delay_buckets"]


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, payers per defaulter, and the baseline accuracy of always predicting no default."""
    return profiling.class_balance(_read_applicants(spark, data_dir))


def completeness_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the history would be lost by dropping incomplete rows or exact duplicates."""
    return profiling.completeness(_read_applicants(spark, data_dir))


def missing_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the history columns that contain nulls by descending null count."""
    return profiling.null_counts(_read_applicants(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants that violate each domain rule."""
    return profiling.rule_violation_counts(_read_applicants(spark, data_dir))


def delay_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies of each delay column's five lowest values, and of values >= 90, which reveal system codes."""
    return segments.notable_delay_values(_read_applicants(spark, data_dir))


def system_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence patterns of system codes across delay columns, with each pattern's default rate."""
    return segments.code_patterns(_read_applicants(spark, data_dir))


def system_code_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants with each system code in each delay column, in any of them, and in all three."""
    return segments.code_overlap(_read_applicants(spark, data_dir))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of age, revolving utilisation, debt ratio and the three delay columns."""
    return distributions.histograms(
        unpivot_values(_read_applicants(spark, data_dir), PLOTTED_COLUMNS)
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates, at 200 points each, to overlay on the histograms."""
    return distributions.kernel_densities(
        _read_applicants(spark, data_dir), PLOTTED_COLUMNS
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the plotted columns."""
    return distributions.box_plots(
        unpivot_values(_read_applicants(spark, data_dir), PLOTTED_COLUMNS)
    )


def delay_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delay columns by Spearman correlation with default, strongest first, excluding system codes."""
    return segments.delay_correlations(_read_applicants(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles and distinct counts of every input in the history and the requests, in one pass each."""

    def profile_table(table_name: str, key: str) -> DataFrame:
        profile = distributions.sketched_profile(
            repartition_if_small(read_table(spark, data_dir, table_name), key), INPUTS
        )
        return profile.select(lit(table_name).alias("table_name"), "*")

    return profile_table("applicants", CLIENT).unionByName(
        profile_table("credit_requests", REQUEST)
    )


def age_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, default rate and lift per age band."""
    return segments.risk_by(
        _read_applicants(spark, data_dir), age_band().alias("age_band")
    )

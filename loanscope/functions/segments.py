"""Column expressions that segment applicants for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    nullif,
    when,
)

from loanscope.schema import DELAYS, SYSTEM_CODES

# Labels that appear in reports.
SYSTEM_CODE_BUCKET = "Cód. sistema (96/98)"
NO_CODE_LEGEND = "nenhuma (sadio)"
DELAY_LEGENDS = ("30-59", "60-89", "90+")
UNKNOWN = "unknown"

MAX_UNGROUPED_DELAY = 4
SUSPICIOUS_DELAY = 90


def delay_bucket(delay: Column) -> Column:
    """Bucket a delay count: one bucket for system codes, one per count up to four, and '5+' for higher counts."""
    return (
        when(delay.isin(*SYSTEM_CODES), SYSTEM_CODE_BUCKET)
        .when(delay <= MAX_UNGROUPED_DELAY, delay.cast("string"))
        .when(delay.isNotNull(), f"{MAX_UNGROUPED_DELAY + 1}+")
        .otherwise("NA")
    )


def delay_bucket_order(delay: Column) -> Column:
    """Return the sort key of a delay's bucket in reports; negative and null delays sort last."""
    return (
        when(delay.isin(*SYSTEM_CODES), MAX_UNGROUPED_DELAY + 2)
        .when(delay >= 0, least(delay, lit(MAX_UNGROUPED_DELAY + 1)))
        .otherwise(999)
    )


def has_code(code: int) -> Column:
    """Check whether any of the three delay columns equals ``code``."""
    return expr(f"{int(code)} IN ({', '.join(DELAYS)})")


def code_legend(code: Column) -> Column:
    """List the labels of the delay columns that equal ``code``, such as '30-59, 90+'."""
    labels = (
        when(col(delay) == code, legend)
        for delay, legend in zip(DELAYS, DELAY_LEGENDS, strict=True)
    )
    return coalesce(nullif(concat_ws(", ", *labels), lit("")), lit(NO_CODE_LEGEND))


def age_band() -> Column:
    return expr("""CASE WHEN idade < 18 THEN 'under 18'
                WHEN idade <= 25 THEN '18-25'
                WHEN idade <= 40 THEN '26-40'
                WHEN idade <= 60 THEN '41-60'
                WHEN idade > 60 THEN '60+' END""")


def state_code() -> Column:
    """Return the trimmed, uppercase state code, or ``UNKNOWN`` if it is null or blank."""
    return expr(f"coalesce(nullif(upper(trim(uf)), ''), '{UNKNOWN}')")


def association_strength(correlation_col: str) -> Column:
    """Label a correlation as negligible, weak, moderate or strong, using the Portuguese report labels."""
    magnitude = F.abs(correlation_col)
    return (
        when(magnitude < 0.10, "desprezível")
        .when(magnitude < 0.20, "fraca")
        .when(magnitude < 0.40, "moderada")
        .when(magnitude >= 0.40, "forte")
    )

"""UTC date and month expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring


def utc_date(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str) -> Column:
    """Return the UTC month as 'YYYY-MM'."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)

"""Arithmetic helpers. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(as_column(numerator), as_column(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))


def double_sql(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def count_cuts_below(value: str, cuts: Sequence[float]) -> Column:
    """Count the ``cuts`` strictly below the SQL expression ``value``, propagating nulls. Intended for short lists."""
    terms = [
        f"if({value} IS NULL, NULL, 0)",
        *(f"int({double_sql(cut)} < {value})" for cut in cuts),
    ]
    return expr(" + ".join(terms))

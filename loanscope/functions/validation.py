"""Application form validation. Each field has ``field_name``, ``lowest``, ``highest`` and ``is_required``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql.functions import expr

from loanscope.functions.arithmetic import double_sql


def is_valid(fields: Sequence[Row]) -> Column:
    """Check that every input is within its inclusive range, or is null and optional. Never returns null."""
    checks = (
        f"coalesce({field.field_name} >= {double_sql(field.lowest)}"
        f" AND {field.field_name} <= {double_sql(field.highest)}, {not field.is_required})"
        for field in fields
    )
    return expr(" AND ".join(checks))


def validation_errors(fields: Sequence[Row]) -> Column:
    """Return an array with a ``field_name``, ``problem`` and ``field_value`` struct for each invalid input."""
    error_structs = (f"""named_struct(
            'field_name', '{field.field_name}',
            'problem', CASE WHEN {field.field_name} IS NULL AND {bool(field.is_required)} THEN 'missing'
                            WHEN {field.field_name} < {double_sql(field.lowest)} THEN 'below'
                            WHEN {field.field_name} > {double_sql(field.highest)} THEN 'above' END,
            'field_value', double({field.field_name}))""" for field in fields)
    return expr(
        f"filter(array({', '.join(error_structs)}), finding -> finding.problem IS NOT NULL)"
    )

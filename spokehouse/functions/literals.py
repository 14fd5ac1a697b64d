"""Helpers for using Python values in SQL statements and filters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokehouse.functions.names import quoted


def sql_literal(value: str | int | date | None) -> str:
    """Format a value as a SQL literal, for statements that cannot be parameterised."""
    if value is None:
        return "null"
    if isinstance(value, int):
        return str(value)
    literal = "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"DATE {literal}" if type(value) is date else literal


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build an IN predicate whose values may include null. It never evaluates to null and supports pushdown."""
    quoted_name = quoted(column)
    literals = ", ".join(sql_literal(value) for value in values if value is not None)
    in_clause = f"{quoted_name} IN ({literals})" if literals else "false"
    return expr(
        f"{quoted_name} IS NULL OR {in_clause}"
        if None in values
        else f"{quoted_name} IS NOT NULL AND {in_clause}"
    )

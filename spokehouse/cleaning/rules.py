"""Row-level cleaning rules. Each rule is a no-op if its required columns are missing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.functions.dates import parse_date
from spokehouse.functions.text import email_domain, full_name

Rule = Callable[[DataFrame], DataFrame]

# Candidate source columns for the order date, in priority order.
ORDER_DATE_COLUMNS = ("order_date", "created_at", "created")


def add_email_domain(rows: DataFrame) -> DataFrame:
    """Add ``email_domain`` so reports can group customers without exposing their email addresses."""
    return (
        rows.withColumn("email_domain", email_domain("email"))
        if "email" in rows.columns
        else rows
    )


def combine_names(rows: DataFrame) -> DataFrame:
    """Replace ``first_name`` and ``last_name`` with ``full_name``."""
    parts = ("first_name", "last_name")
    return (
        rows.withColumn("full_name", full_name(*parts)).drop(*parts)
        if set(parts) <= set(rows.columns)
        else rows
    )


def read_order_date(rows: DataFrame) -> DataFrame:
    """Parse ``order_date`` from the first candidate column present. Unparseable values become null."""
    source_column = next(
        (name for name in ORDER_DATE_COLUMNS if name in rows.columns), None
    )
    return (
        rows.withColumn("order_date", parse_date(col(source_column)))
        if source_column
        else rows
    )


def fill_defaults(**defaults: float | str | bool) -> Rule:
    """Return a rule that fills null and NaN values in the named columns with their defaults."""

    def fill(rows: DataFrame) -> DataFrame:
        fill_values = {
            name: value for name, value in defaults.items() if name in rows.columns
        }
        return rows.fillna(fill_values) if fill_values else rows

    return fill

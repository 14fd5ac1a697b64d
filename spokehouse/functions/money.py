"""Expressions for monetary amounts. Amounts stay unrounded doubles, so nulls and NaN propagate."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Prices and discounts have two decimals each, so anything beyond the fourth is floating-point noise.
SIGNIFICANT_DECIMALS = 4


def gross_amount() -> Column:
    """Return an order line's list price multiplied by its quantity."""
    return col("list_price") * col("quantity")


def net_amount() -> Column:
    """Return an order line's amount after discount. The discount is a fraction."""
    return gross_amount() * (1 - col("discount"))


def round_for_ranking(amount: Column | str) -> Column:
    """Round off floating-point error caused by summation order, so that equal totals tie in a ranking."""
    return F.round(amount, SIGNIFICANT_DECIMALS)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null, since a single non-finite amount would corrupt an entire model."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)

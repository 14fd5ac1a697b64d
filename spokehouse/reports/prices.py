"""Catalogue price history and audits, derived from ingested product versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nanvl, when

from spokehouse.entities import INGESTED_AT, PRODUCTS
from spokehouse.marts.history import get_cleaned_versions, get_daily_versions
from spokehouse.operators.periods import lookup_as_of, build_validity_periods

# Prices that differ by no more than half a cent count as equal.
PRICE_TOLERANCE = 0.005


def build_price_periods(raw_products: DataFrame) -> DataFrame:
    """Build contiguous price validity periods per product. ``valid_to`` is exclusive, and null for the open period."""
    return build_validity_periods(
        get_cleaned_versions(raw_products, PRODUCTS),
        "product_id",
        INGESTED_AT,
        ["list_price"],
    )


def audit_prices(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count lines per known product priced below or above the catalogue price as of the start of the order date.

    Lines are pre-aggregated by product, day and price before the as-of join. The catalogue has at most one period per
    product and day, so the work for even a skewed product is bounded by its number of days and distinct prices.
    """
    line_counts = lines.groupBy("product_id", "order_date", "list_price").agg(
        count("*").alias("lines")
    )
    catalogue = get_daily_versions(raw_products, PRODUCTS).select(
        "product_id", "valid_from", col("list_price").alias("catalogue_price")
    )
    with_catalogue_price = lookup_as_of(
        line_counts, "order_date", catalogue, "product_id", "inner"
    )

    price_diff = nanvl(col("list_price") - col("catalogue_price"), lit(None))
    conditions = {
        "line_count": lit(True),
        "unpriced_count": isnull("catalogue_price"),
        "below_count": price_diff < -PRICE_TOLERANCE,
        "above_count": price_diff > PRICE_TOLERANCE,
    }
    return with_catalogue_price.groupBy("product_id").agg(
        *(
            F.sum(when(condition, col("lines")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )

"""Inventory reports: stock valuation, days of cover and month-end snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from spokehouse.entities import INGESTED_AT
from spokehouse.functions.dates import month_index, month_of
from spokehouse.functions.money import sum_or_zero
from spokehouse.operators.joins import lookup
from spokehouse.operators.latest import latest_by_key
from spokehouse.storage.scratch import stage

_STOCK_KEY = ["product_id", "store_id"]


def stock_value(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Value the stock of known products at catalogue prices by store and category. Negative quantities add no value."""
    quantity = col("quantity")
    on_hand = when(quantity > 0, quantity)
    return (
        lookup(
            stocks,
            products.select("product_id", "category_id", "list_price"),
            "product_id",
            "inner",
        )
        .groupBy("store_id", "category_id")
        .agg(
            count("*").alias("product_count"),
            count_if(quantity <= 0).alias("out_of_stock_count"),
            sum_or_zero(on_hand).alias("units"),
            sum_or_zero(on_hand * col("list_price")).alias("stock_value"),
        )
    )


def stock_cover(stocks: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute days of cover at the historical sales rate for each store and product with stock or sales."""
    sales_totals = stage(
        lines.where(isnotnull("order_date"))
        .groupBy(*_STOCK_KEY)
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
    )
    days_observed = sales_totals.agg(
        datediff(F.max("last_sale_date"), F.min("first_sale_date")) + 1
    ).scalar()
    units_available = greatest("quantity", lit(0.0))
    units_sold = zeroifnull("units_sold")
    return (
        stocks.dropna(subset=_STOCK_KEY)
        .join(sales_totals.dropna(subset=_STOCK_KEY), _STOCK_KEY, "full")
        .select(
            "store_id",
            "product_id",
            col("quantity").alias("on_hand"),
            units_sold.alias("units_sold"),
            "last_sale_date",
            when(units_sold > 0, units_available * days_observed / units_sold).alias(
                "cover_days"
            ),
        )
    )


def month_end_stock(raw_stocks: DataFrame) -> DataFrame:
    """Return each store's month-end stock since its first stock count, carrying counts forward until replaced.

    Instead of forward-filling every count into each month, this computes its delta from the previous count and takes
    a running sum of the deltas per store. Each window partition has at most one row per month.
    """
    counts = raw_stocks.dropna(subset=_STOCK_KEY).withColumn(
        "month", month_of(col(INGESTED_AT).cast("date"))
    )
    measures = {
        "product_count": lit(1),
        "units": zeroifnull("quantity").cast("bigint"),
        "out_of_stock_count": zeroifnull((col("quantity") <= 0).cast("int")),
    }
    closing_stock = latest_by_key(
        counts, [*_STOCK_KEY, "month"], [INGESTED_AT]
    ).withColumns(measures)

    stock_window = Window.partitionBy(*_STOCK_KEY).orderBy("month")
    deltas = closing_stock.withColumns(
        {name: col(name) - lag(name, 1, 0).over(stock_window) for name in measures}
    )
    monthly_deltas = deltas.groupBy("store_id", "month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    store_window = Window.partitionBy("store_id").orderBy("month")
    stock_levels = monthly_deltas.withColumns(
        {
            "next_month": lead("month").over(store_window),
            **{name: F.sum(name).over(store_window) for name in measures},
        }
    )
    end_month = coalesce(
        "next_month", counts.agg(add_months(F.max("month"), 1)).scalar()
    )
    return (
        stock_levels.withColumn("months", month_index(end_month) - month_index("month"))
        .withColumn("offset", explode(sequence(lit(0), col("months") - 1)))
        .select(
            "store_id", add_months("month", "offset").alias("snapshot_month"), *measures
        )
    )

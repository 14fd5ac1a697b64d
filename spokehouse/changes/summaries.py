"""Summarise the results of applied or planned merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from spokehouse.functions.dates import month_of
from spokehouse.operators.joins import union_all
from spokehouse.operators.merge import INSERT, UPDATE, is_effective_change


def summarise_stock_changes(changes: DataFrame) -> DataFrame:
    """Return the outcome and the old and new quantity for each key in the planned stock changes."""
    return changes.select(
        "after.store_id",
        "after.product_id",
        "outcome",
        col("before.quantity").alias("old_quantity"),
        when(is_effective_change(), col("after.quantity"))
        .otherwise(col("before.quantity"))
        .alias("new_quantity"),
    )


def count_order_changes_by_month(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the merged ``orders`` per month, along with the rows that ``changes`` inserted, updated or moved in."""
    month = month_of("after.order_date")
    month_changed = ~month.eqNullSafe(month_of("before.order_date"))
    order_months = orders.select(month_of("order_date").alias("order_month"))
    change_outcomes = changes.select(
        month.alias("order_month"), "outcome", month_changed.alias("moved")
    )
    outcome = col("outcome")
    return (
        union_all([order_months, change_outcomes])
        .groupBy("order_month")
        .agg(
            count_if(outcome.isNull()).alias("row_count"),
            count_if(outcome == INSERT).alias("inserted_count"),
            count_if(outcome == UPDATE).alias("updated_count"),
            count_if((outcome == UPDATE) & col("moved")).alias("moved_in_count"),
        )
    )


def compare_daily_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two daily revenue snapshots by date. Revenue is null where a date is missing from a snapshot."""
    snapshots = {"revenue_before": before, "revenue_after": after}
    combined = union_all(
        revenue.withColumnRenamed("daily_revenue", name)
        for name, revenue in snapshots.items()
    )
    return combined.groupBy("order_date").agg(
        *(F.max(name).alias(name) for name in snapshots)
    )

"""Revenue KPIs per day, per product and per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, row_number, try_divide

from spokehouse.functions.money import round_for_ranking


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum net revenue per order date from line-level or order-level sales. Null dates form their own group."""
    return _sum_revenue_by(sales, "order_date", "daily_revenue")


def product_sales(lines: DataFrame) -> DataFrame:
    """Sum net sales per product. The result is unsorted because stored tables do not preserve row order."""
    return _sum_revenue_by(lines, "product_id", "total_sales")


def sales_rank_order() -> list[Column]:
    """Return the sort order for product rankings: sales descending, with ties broken by ascending product ID."""
    return [round_for_ranking("total_sales").desc(), col("product_id").asc()]


def get_top_products(
    totals: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` rows of :func:`product_sales`, with their rank and product name.

    Each task keeps only its local top N, which avoids a full sort and limits the window to ``count`` rows.
    """
    top_totals = (
        totals.where(isnotnull("total_sales")).orderBy(*sales_rank_order()).limit(count)
    )
    top_products = products.select("product_id", "product_name").join(
        top_totals, "product_id"
    )
    rank = row_number().over(Window.orderBy(*sales_rank_order()))
    return top_products.select(
        rank.alias("sales_rank"), "product_id", "product_name", "total_sales"
    )


def customer_value(sales: DataFrame) -> DataFrame:
    """Compute each customer's revenue, order count, last purchase date, average order value and simple lifetime value.

    Pre-aggregating by order mitigates skew from high-volume customers and gives an exact order count without a
    distinct aggregate. Simple lifetime value is average order value times purchase frequency.
    """
    return customer_totals(_aggregate_by_order(sales, "customer_id"))


def compute_partial_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``net_amount``, ``orders`` and ``last_date`` per group. Results for disjoint orders can be merged."""
    aggs = F.sum("net_amount"), F.sum("orders"), F.max("last_date")
    return (
        _aggregate_by_order(sales, *keys)
        .groupBy(*keys)
        .agg(*aggs)
        .toDF(*keys, "net_amount", "orders", "last_date")
    )


def customer_totals(partials: DataFrame) -> DataFrame:
    """Merge the output of :func:`compute_partial_totals` into the metrics of :func:`customer_value`."""
    revenue = F.sum("net_amount")
    purchase_count = F.sum("orders")
    avg_order_value = try_divide(revenue, purchase_count)
    return partials.groupBy("customer_id").agg(
        revenue.alias("total_revenue"),
        purchase_count.alias("purchase_count"),
        F.max("last_date").alias("last_purchase_date"),
        avg_order_value.alias("avg_order_value"),
        (avg_order_value * purchase_count).alias("ltv"),
    )


def compute_enriched_customer_value(
    sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add all cleaned customer columns to :func:`customer_value`. They are null for unmatched customers."""
    return customer_value(sales).join(customers, "customer_id", "left")


def _aggregate_by_order(sales: DataFrame, *keys: str) -> DataFrame:
    orders = sales.groupBy("order_id", *keys)
    orders = orders.agg(
        F.sum("net_amount").alias("net_amount"), F.max("order_date").alias("last_date")
    )
    return orders.withColumn("orders", isnotnull("order_id").cast("int"))


def _sum_revenue_by(sales: DataFrame, key: str, output_col: str) -> DataFrame:
    return sales.groupBy(key).agg(F.sum("net_amount").alias(output_col))

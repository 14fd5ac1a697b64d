"""Report entry points, computed directly from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.reports import (
    customers,
    estimates,
    inventory,
    prices,
    quality,
    sales,
    staff,
)
from spokehouse.sizing import sized_for
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.scratch import stage


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its line totals, including orders without lines."""
    return (
        Dataset(spark, data_dir)
        .sales()
        .summarise(sales.totals_per_order, "customer_id", "order_date")
    )


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per store and month, with revenue for the same month of the prior year."""
    dataset = Dataset(spark, data_dir)
    return sales.revenue_by_store_and_month(
        dataset.sales().per_order("store_id", "order_date"), dataset.current("stores")
    )


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, gross and net revenue by category and brand, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.sales().lines_of_any_product("order_id")
    products_df = dataset.current("products", "category_id", "brand_id")
    totals_df = sales.revenue_by_category_and_brand(
        lines_df, products_df, dataset.current("brands"), dataset.current("categories")
    )
    with sized_for(spark, dataset.sales().row_count()):
        return stage(totals_df)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and year."""
    dataset = Dataset(spark, data_dir)
    products_df = dataset.current("products", "category_id", "product_name")
    return sales.top_products_by_category(
        dataset.sales().lines_of_any_product("order_date"), products_df, count=5
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales, with their individual and cumulative share of revenue."""
    return sales.revenue_shares(Dataset(spark, data_dir).sales().per_product())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a seven-day moving average and a running total."""
    return sales.revenue_trend(Dataset(spark, data_dir).sales().lines("order_date"))


def shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped and late order counts and the average days to ship per store and month."""
    return sales.shipping_by_store_and_month(Dataset(spark, data_dir).current("orders"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    raw_sales = Dataset(spark, data_dir).sales()
    with sized_for(spark, raw_sales.row_count()):
        return sales.product_affinities(raw_sales.line_keys())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        Dataset(spark, data_dir).sales().per_order("customer_id", "order_date")
    )


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative value per customer for each monthly cohort of first-time buyers."""
    return customers.cohort_value(
        Dataset(spark, data_dir).sales().per_order("customer_id", "order_date")
    )


def customer_value_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, buyer count and revenue by state, city and email domain."""
    dataset = Dataset(spark, data_dir)
    return customers.value_by_attribute(
        dataset.sales().lines("customer_id"), dataset.current("customers")
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customer ids that share an email or phone, which deduplication by id cannot detect."""
    return customers.find_duplicate_groups(
        Dataset(spark, data_dir).current("customers", "email", "phone")
    )


def staff_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the staff with sales in each store by revenue."""
    dataset = Dataset(spark, data_dir)
    return staff.rank_staff_by_revenue(
        dataset.sales().per_order("store_id", "staff_id"), dataset.current("staffs")
    )


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's full reporting chain, flagging those in or below a management cycle."""
    return staff.build_reporting_chains(Dataset(spark, data_dir).current("staffs"))


def staff_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll sales up the management hierarchy to get each manager's total team revenue."""
    dataset = Dataset(spark, data_dir)
    return staff.team_revenue(
        dataset.sales().lines("staff_id"), dataset.current("staffs")
    )


def inventory_value_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of stock on hand at catalogue prices, per store and category."""
    dataset = Dataset(spark, data_dir)
    return inventory.stock_value(dataset.current("stocks"), dataset.current("products"))


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock with sales per store and product to identify shortages and dead stock."""
    dataset = Dataset(spark, data_dir)
    return inventory.stock_cover(
        dataset.current("stocks"), dataset.sales().lines("store_id", "order_date")
    )


def inventory_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each store's month-end stock snapshots from the load history."""
    return inventory.month_end_stock(Dataset(spark, data_dir).raw("stocks"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each catalogue price."""
    return prices.build_price_periods(Dataset(spark, data_dir).raw("products"))


def sales_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product's sales lines priced below or above the catalogue price as of the order date."""
    dataset = Dataset(spark, data_dir)
    return prices.audit_prices(
        dataset.sales().lines_of_any_product("order_date"), dataset.raw("products")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication and the keys tied on ingestion time for each entity."""
    return quality.count_duplicate_keys(Dataset(spark, data_dir).raw)


def cleaning_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows for which each cleaning rule applied a default or could not derive a value."""
    return quality.count_cleaning_rule_hits(Dataset(spark, data_dir).raw)


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys across the cleaned entities."""
    return quality.count_orphaned_keys(Dataset(spark, data_dir).raw)


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a ten-minute watermark would treat as late, per feed and day."""
    dataset = Dataset(spark, data_dir)
    return quality.count_late_arrivals(
        {name: dataset.table(name) for name in ("order_feed", "stock_feed")}
    )


def approx_customer_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer value with an approximate order count, which is cheaper on a very large fact table."""
    return estimates.customer_value(
        Dataset(spark, data_dir).sales().lines("customer_id")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by store and month, and at every coarser grain."""
    orders_df = (
        Dataset(spark, data_dir)
        .sales()
        .per_order("customer_id", "store_id", "order_date")
    )
    return estimates.estimate_distinct_buyers(orders_df)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per store."""
    return estimates.estimate_order_value_quantiles(
        Dataset(spark, data_dir).sales().per_order("store_id")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least one in 500 sales lines, with approximate counts."""
    return estimates.find_frequent_products(
        Dataset(spark, data_dir).sales().line_keys(), min_share=0.002
    )

"""Merge a data directory's change feeds into tables built from its raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from spokehouse.changes import feeds, summaries
from spokehouse.changes.refresh import refresh_sales
from spokehouse.concurrency import run_steps_concurrently
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.marts import kpis, star
from spokehouse.operators.merge import plan_changes
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.partitioning import by_month
from spokehouse.storage.scratch import Scratch, stage
from spokehouse.storage.targets import Folder
from spokehouse.storage.upsert import apply_changes, stage_changes, upsert


def upsert_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the orders table. Older versions never overwrite newer ones."""
    dataset = Dataset(spark, data_dir)
    silver = Lakehouse.isolated(spark, dataset.merge_layouts()).silver
    silver.replace("orders", feeds.add_version_column(dataset.current("orders")))
    return upsert(
        feeds.get_latest_order_changes(dataset.table("order_feed")),
        silver.table("orders"),
        feeds.ORDER_MERGE_RULE,
    )


def upsert_stocks_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stock feed into a path-based stocks table, keyed by store and product."""
    dataset = Dataset(spark, data_dir)
    stocks = Folder(spark, Scratch(spark).path("stocks"), MERGE_LAYOUTS["stocks"])
    stocks.create(feeds.add_version_column(dataset.current("stocks")))
    return upsert(
        feeds.get_latest_stock_changes(dataset.table("stock_feed")),
        stocks,
        feeds.STOCK_MERGE_RULE,
    )


def upsert_orders_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into monthly partitions and count per month. A corrected date can change the partition."""
    dataset = Dataset(spark, data_dir)
    silver = Lakehouse.isolated(
        spark, {"orders": by_month("order_date", "order_month")}
    ).silver
    has_order_id = isnotnull("order_id")
    silver.replace(
        "orders",
        feeds.add_version_column(dataset.current("orders").where(has_order_id)),
    )
    orders = silver.table("orders")
    source = feeds.get_latest_order_changes(
        dataset.table("order_feed").where(has_order_id)
    )
    changes = stage_changes(
        source, orders, feeds.ORDER_MERGE_RULE, Scratch(spark), with_repeats=True
    )
    apply_changes(changes, orders)
    return summaries.count_order_changes_by_month(orders.read(), changes)


def upsert_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the stock feed merge and report the outcome for each store and product."""
    dataset = Dataset(spark, data_dir)
    source = feeds.get_latest_stock_changes(dataset.table("stock_feed"))
    return summaries.summarise_stock_changes(
        plan_changes(
            feeds.add_version_column(dataset.current("stocks")),
            source,
            feeds.STOCK_MERGE_RULE,
        )
    )


def kpi_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed, refresh the sales fact and daily revenue, and compare revenue before and after."""
    dataset = Dataset(spark, data_dir)
    lakehouse = dataset.lakehouse(dataset.merge_layouts(), entities=["order_items"])
    orders = lakehouse.silver.create().table("orders")
    fact = lakehouse.gold.create().table("fact_sales")
    daily_revenue = lakehouse.gold.table("kpi_daily_revenue")
    sales, _ = run_steps_concurrently(
        spark,
        lambda: fact.replace(star.sales_fact(dataset.sales().lines())),
        lambda: orders.replace(feeds.add_version_column(dataset.current("orders"))),
    )
    revenue = daily_revenue.replace(kpis.daily_revenue(sales))

    feed = dataset.table("order_feed")
    revenue_before, _ = run_steps_concurrently(
        spark,
        lambda: stage(revenue),
        lambda: upsert(
            feeds.get_latest_order_changes(feed), orders, feeds.ORDER_MERGE_RULE
        ),
    )
    refresh_sales(
        feed,
        orders,
        lakehouse.bronze.table("order_items"),
        dataset.raw("products"),
        fact,
        daily_revenue,
    )
    return summaries.compare_daily_revenue(revenue_before, daily_revenue.read())

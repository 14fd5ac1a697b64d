"""Silver jobs that clean one entity from a data directory and return its latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse import entities
from spokehouse.changes.feeds import FEED_VERSION_COLUMNS
from spokehouse.cleaning.clean import clean, clean_latest_records
from spokehouse.lakehouse import Lakehouse
from spokehouse.sources.dataset import Dataset


def clean_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per brand."""
    return _rebuild_silver_table(spark, data_dir, entities.BRANDS)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per category."""
    return _rebuild_silver_table(spark, data_dir, entities.CATEGORIES)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per customer, with email domain and full name."""
    return _rebuild_silver_table(spark, data_dir, entities.CUSTOMERS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per order, product and line number."""
    return _rebuild_silver_table(spark, data_dir, entities.ORDER_ITEMS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per order, with the order date parsed as a date."""
    return _rebuild_silver_table(spark, data_dir, entities.ORDERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per product, with a missing price set to zero."""
    return _rebuild_silver_table(spark, data_dir, entities.PRODUCTS)


def clean_staffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per member of staff, with a full name."""
    return _rebuild_silver_table(spark, data_dir, entities.STAFFS)


def clean_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current stock count per store and product."""
    return _rebuild_silver_table(spark, data_dir, entities.STOCKS)


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current row per store."""
    return _rebuild_silver_table(spark, data_dir, entities.STORES)


def clean_orders_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders from the order feed, deriving the order date from the creation timestamp."""
    return clean_latest_records(
        Dataset(spark, data_dir).table("order_feed"),
        entities.ORDERS,
        FEED_VERSION_COLUMNS,
    )


def clean_stocks_with_stock_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stock counts from the stock feed, including the stock id in the business key."""
    return clean_latest_records(
        Dataset(spark, data_dir).table("stock_feed"),
        entities.STOCKS,
        FEED_VERSION_COLUMNS,
    )


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, entity: entities.Entity
) -> DataFrame:
    """Overwrite an entity's silver table and read it back, dropping the non-deterministic processing timestamp."""
    cleaned_df = clean(Dataset(spark, data_dir).raw(entity.name), entity)
    return (
        Lakehouse.isolated(spark)
        .silver.replace(entity.name, cleaned_df)
        .drop(entities.PROCESSED_AT)
    )

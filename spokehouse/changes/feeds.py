"""Prepare the order and stock change feeds and their target tables for merging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.cleaning.rules import read_order_date
from spokehouse.entities import INGESTED_AT
from spokehouse.operators.latest import latest_by_key
from spokehouse.operators.merge import MergeRule

# Messages are ordered by change time, with arrival time as the tie-breaker.
FEED_VERSION_COLUMNS = ("changed_at", "received_at")

# Version column of a merge target: ingestion time for loaded rows, change time for feed rows.
VERSION_COLUMN = "version_ts"

ORDER_MERGE_RULE = MergeRule(keys=["order_id"], version=VERSION_COLUMN)
STOCK_MERGE_RULE = MergeRule(keys=["product_id", "store_id"], version=VERSION_COLUMN)


def add_version_column(df: DataFrame) -> DataFrame:
    """Rename the ingestion timestamp to the version column so cleaned rows can seed a merge target."""
    return df.withColumnRenamed(INGESTED_AT, VERSION_COLUMN)


def prepare_order_feed(order_feed: DataFrame) -> DataFrame:
    """Derive the order date and version columns that the orders table expects."""
    return read_order_date(order_feed).withColumnRenamed("changed_at", VERSION_COLUMN)


def get_latest_order_changes(order_feed: DataFrame) -> DataFrame:
    """Return the latest message per order with only the orders table's columns. The feed has no ``staff_id``."""
    latest = prepare_order_feed(
        latest_by_key(order_feed, ORDER_MERGE_RULE.keys, FEED_VERSION_COLUMNS)
    )
    return latest.drop("message_id", "created_at", "received_at")


def get_latest_stock_counts(stock_feed: DataFrame) -> DataFrame:
    """Return the latest message per store and product, dropping ``received_at``."""
    return latest_by_key(stock_feed, STOCK_MERGE_RULE.keys, FEED_VERSION_COLUMNS).drop(
        "received_at"
    )


def get_latest_stock_changes(stock_feed: DataFrame) -> DataFrame:
    """Return :func:`get_latest_stock_counts` with only the stocks table's columns."""
    return (
        get_latest_stock_counts(stock_feed)
        .drop("stock_id")
        .withColumnRenamed("changed_at", VERSION_COLUMN)
    )

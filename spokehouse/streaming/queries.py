"""Run the streaming jobs over the historical data in a directory and return the resulting tables.

History is replayed in three batches by arrival time. For each batch, the job resumes from its checkpoint, processes the
available data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from spokehouse.changes.feeds import add_version_column
from spokehouse.concurrency import run_steps_concurrently
from spokehouse.entities import CUSTOMERS, INGESTED_AT
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.marts import star
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.replay import Replay
from spokehouse.storage.scratch import Scratch
from spokehouse.streaming import feeds, tables
from spokehouse.streaming.runner import StreamRun


def stream_dedup_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order messages with a ten-minute watermark, processing the whole feed as the initial backlog."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir)
    messages_table = lakehouse.silver.create().table("order_messages")
    feeds.deduplicate_feed(
        dataset.stream("order_feed"), messages_table, run
    ).awaitTermination()
    return messages_table.read()


def stream_hourly_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct order messages per hour and status, processing the whole feed as the initial backlog."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir)
    activity_table = lakehouse.gold.create().table("hourly_order_activity")
    feeds.count_hourly_activity(
        dataset.stream("order_feed"), activity_table, run
    ).awaitTermination()
    return activity_table.read()


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the silver orders table in micro-batches."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir, by_order=True)
    initial_orders = add_version_column(
        dataset.current("orders").where(isnotnull("order_id"))
    )
    replay, _ = run_steps_concurrently(
        spark,
        lambda: Replay(dataset.table("order_feed"), "received_at"),
        lambda: lakehouse.silver.replace(
            "orders", feeds.with_message_columns(initial_orders)
        ),
    )
    while replay.remaining:
        feeds.maintain_orders(
            replay.release(), lakehouse.silver.table("orders"), run
        ).awaitTermination()
    return lakehouse.silver.read("orders").select(*initial_orders.columns)


def stream_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an inventory snapshot from the stock feed across query restarts."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir)
    inventory_table = lakehouse.gold.create().table("fact_inventory")
    replay = Replay(dataset.table("stock_feed"), "received_at")
    while replay.remaining:
        feeds.maintain_inventory(
            replay.release(), inventory_table, run
        ).awaitTermination()
    return inventory_table.read().select(*star.FACT_INVENTORY, "last_updated")


def stream_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally clean customers with a non-null ID and upsert them into the silver table."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir)
    replay = Replay(dataset.raw("customers"), INGESTED_AT)
    while replay.remaining:
        customers_with_id = replay.release().where(isnotnull("customer_id"))
        tables.maintain_silver(
            customers_with_id, CUSTOMERS, lakehouse, run
        ).awaitTermination()
    return lakehouse.silver.read("customers").select(
        *dataset.current("customers").columns
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sales fact table from independent streams of orders and order lines, including corrections."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir, by_order=True)
    order_replay, line_replay = run_steps_concurrently(
        spark,
        lambda: Replay(dataset.raw("orders"), INGESTED_AT),
        lambda: Replay(dataset.raw("order_items"), INGESTED_AT),
    )
    products = dataset.raw("products")
    while order_replay.remaining:
        tables.maintain_sales_fact(
            order_replay.release(), line_replay.release(), products, lakehouse, run
        ).awaitTermination()
    return lakehouse.gold.read("fact_sales")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue from a stream of order lines and their corrections."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir, by_order=True)
    orders_table = lakehouse.silver.create().table("orders")
    replay, _ = run_steps_concurrently(
        spark,
        lambda: Replay(dataset.raw("order_items"), INGESTED_AT),
        lambda: orders_table.create(dataset.current("orders", "order_date")),
    )
    while replay.remaining:
        tables.maintain_daily_revenue(
            replay.release(), orders_table, dataset.raw("products"), lakehouse, run
        ).awaitTermination()
    return lakehouse.gold.read("kpi_daily_revenue")


def stream_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain customer lifetime value from a stream of orders, including orders reassigned to another customer."""
    dataset, lakehouse, run = _set_up_job(spark, data_dir, by_order=True)
    amounts_table = lakehouse.silver.create().table(
        "order_amounts", lakehouse.silver.layouts["orders"]
    )
    replay, _ = run_steps_concurrently(
        spark,
        lambda: Replay(dataset.raw("orders"), INGESTED_AT),
        lambda: amounts_table.create(dataset.sales().per_order("order_id")),
    )
    while replay.remaining:
        tables.maintain_customer_value(
            replay.release(), amounts_table, lakehouse, run
        ).awaitTermination()
    return lakehouse.gold.read("customer_ltv")


def _set_up_job(
    spark: SparkSession, data_dir: str, by_order: bool = False
) -> tuple[Dataset, Lakehouse, StreamRun]:
    """Return a job's input dataset, isolated lakehouse and run configuration.

    With ``by_order``, tables keyed by order are partitioned according to the dataset's size.
    """
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.isolated(
        spark, dataset.merge_layouts() if by_order else MERGE_LAYOUTS
    )
    return dataset, lakehouse, StreamRun(Scratch(spark).path("checkpoint"))

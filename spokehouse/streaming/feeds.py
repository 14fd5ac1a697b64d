"""Streaming jobs that consume the order and stock change feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    timestamp_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.changes.feeds import (
    FEED_VERSION_COLUMNS,
    ORDER_MERGE_RULE,
    STOCK_MERGE_RULE,
    prepare_order_feed,
)
from spokehouse.functions.dates import ntz_to_instant, truncate_to_hour
from spokehouse.operators.latest import get_precedence_columns
from spokehouse.operators.merge import MergeRule
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table, Target
from spokehouse.storage.upsert import upsert
from spokehouse.streaming.runner import StreamRun

DEFAULT_WATERMARK = "10 minutes"

# Metadata of the last message applied to an order, stored to break ties with messages in other micro-batches.
MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "created_at": "string",
    "received_at": "timestamp_ntz",
}

_INVENTORY_RULE = MergeRule(
    STOCK_MERGE_RULE.keys,
    "last_updated",
    tie_breakers=["received_at", "stock_id", "quantity"],
)
_HOURLY_RULE = MergeRule(
    ["hour_start", "order_status"], version="message_count", null_keys_match=True
)
_EVENT_TIME = "_event_time"
_SALT = "_salt"


def deduplicate_feed(
    feed: DataFrame, table: Table, run: StreamRun, watermark: str = DEFAULT_WATERMARK
) -> StreamingQuery:
    """Deduplicate a feed on all columns except ``received_at`` and append it to ``table``.

    A message is kept in state until the watermark passes its ``changed_at``, which bounds the state size. Messages
    older than the watermark or with a null ``changed_at`` are dropped.
    """
    return run.append(
        _deduplicate_messages(feed.drop("received_at"), watermark).drop(_EVENT_TIME),
        table,
    )


def count_hourly_activity(
    order_feed: DataFrame,
    table: Table,
    run: StreamRun,
    watermark: str = DEFAULT_WATERMARK,
) -> StreamingQuery:
    """Maintain distinct order message counts per event-time hour and status, including open windows.

    Counts only increase, so the count itself serves as the version column for the upsert.
    """
    messages = _deduplicate_messages(
        order_feed.select("message_id", "changed_at", "order_status"), watermark
    )
    counts = messages.groupBy(
        window(_EVENT_TIME, "1 hour"),
        truncate_to_hour(col("changed_at")).alias("hour_start"),
        "order_status",
    ).agg(count("*").alias("message_count"))

    def process_batch(batch_df: DataFrame) -> None:
        # Stage the batch so that each read does not re-execute the stateful operators.
        with Scratch(table.spark) as scratch:
            upsert(scratch.stage(batch_df), table, _HOURLY_RULE)

    return run.each_batch(counts.drop("window"), process_batch)


def with_message_columns(orders: DataFrame) -> DataFrame:
    """Add null message metadata columns to versioned orders to seed the target of :func:`maintain_orders`."""
    return orders.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in MESSAGE_COLUMNS.items()}
    )


def maintain_orders(
    order_feed: DataFrame, target: Target, run: StreamRun
) -> StreamingQuery:
    """Upsert order messages, including late arrivals. Those with a null ``order_id`` or ``changed_at`` are dropped."""
    _, *tie_breakers = get_precedence_columns(
        order_feed.columns, ORDER_MERGE_RULE.keys, FEED_VERSION_COLUMNS
    )
    rule = replace(ORDER_MERGE_RULE, tie_breakers=tie_breakers)
    messages = prepare_order_feed(order_feed.dropna(subset=["order_id", "changed_at"]))
    return run.each_batch(messages, lambda batch_df: upsert(batch_df, target, rule))


def maintain_inventory(
    stock_feed: DataFrame, target: Target, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest stock level per store and product, storing ``changed_at`` as ``last_updated``."""
    stock_levels = stock_feed.dropna(
        subset=[*STOCK_MERGE_RULE.keys, "changed_at"]
    ).withColumnRenamed("changed_at", "last_updated")
    return run.each_batch(
        stock_levels, lambda batch_df: upsert(batch_df, target, _INVENTORY_RULE)
    )


def _deduplicate_messages(feed: DataFrame, delay: str) -> DataFrame:
    """Deduplicate a feed with a watermark, dropping rows with a null ``changed_at``.

    Streaming deduplication has no map-side aggregation, so a producer stuck in a retry loop would cause skew in one
    task. Duplicates are therefore dropped in two stages: first salted by input partition ID, then globally.
    """
    salted_df = _with_watermark(feed, delay).withColumn(_SALT, spark_partition_id())
    return salted_df.dropDuplicates().drop(_SALT).dropDuplicates()


def _with_watermark(feed: DataFrame, delay: str) -> DataFrame:
    # The initial watermark is the epoch. Clamp earlier event times to just after it so they are not dropped as late.
    event_time = greatest(ntz_to_instant(col("changed_at")), timestamp_seconds(lit(1)))
    return (
        feed.where(isnotnull("changed_at"))
        .withColumn(_EVENT_TIME, event_time)
        .withWatermark(_EVENT_TIME, delay)
    )

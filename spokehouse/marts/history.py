"""Historical views of gold tables, rebuilt from the record versions retained in the bronze tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    when,
)

from spokehouse.cleaning.clean import apply_rules, select_latest_columns
from spokehouse.entities import CUSTOMERS, INGESTED_AT, Entity
from spokehouse.functions.dates import month_of
from spokehouse.functions.money import round_for_ranking, sum_or_zero
from spokehouse.marts import star
from spokehouse.marts.raw_sales import RawSales
from spokehouse.operators.joins import lookup
from spokehouse.operators.latest import latest_by_key
from spokehouse.operators.periods import lookup_as_of, build_validity_periods

# Maps each status name to its code in the order_status column.
ORDER_STATUSES = {"pending": 1, "processing": 2, "rejected": 3, "completed": 4}


def get_cleaned_versions(
    raw_df: DataFrame, entity: Entity, version_col: str = INGESTED_AT
) -> DataFrame:
    """Return the latest row per non-null key and ``version_col`` value, cleaned. Requires a single-column key."""
    (key,) = entity.keys
    return apply_rules(
        latest_by_key(raw_df.where(isnotnull(key)), [key, version_col], [INGESTED_AT]),
        entity,
    )


def get_daily_versions(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the cleaned versions that were current at a midnight, with the first such date as ``valid_from``."""
    ingestion_date = col(INGESTED_AT).cast("date")
    valid_from = date_add(
        ingestion_date,
        (col(INGESTED_AT) > ingestion_date.cast("timestamp_ntz")).cast("int"),
    )
    return get_cleaned_versions(
        raw_df.withColumn("valid_from", valid_from), entity, "valid_from"
    )


def build_customer_dimension_history(raw_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer and validity period."""
    key, *attributes = star.DIM_CUSTOMERS
    return build_validity_periods(
        get_cleaned_versions(raw_customers, CUSTOMERS), key, INGESTED_AT, attributes
    )


def revenue_by_state(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Aggregate orders and revenue both by the customer's state at order time and by their current state.

    The customer dimension keeps only the current address, so it attributes all past sales to the current state.
    ``sales`` must have one row per order. Orders with an unknown customer or state are grouped under a null state.
    """
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        count("*").alias("orders"), F.sum("net_amount").alias("revenue")
    )
    past_states = get_daily_versions(raw_customers, CUSTOMERS).select(
        "customer_id", "valid_from", "state"
    )
    as_sold = lookup_as_of(
        daily_sales,
        "order_date",
        past_states.withColumnRenamed("state", "past_state"),
        "customer_id",
    )
    joined = lookup(
        as_sold,
        select_latest_columns(raw_customers, CUSTOMERS, ["state"]),
        "customer_id",
    )
    unpivoted = joined.select(
        "orders",
        "revenue",
        posexplode(array("past_state", "state")).alias("view", "state"),
    )
    return unpivoted.groupBy("state").agg(
        *(
            sum_or_zero(when(col("view") == position, col(measure))).alias(
                f"{measure}_{view}"
            )
            for position, view in enumerate(("as_sold", "today"))
            for measure in ("orders", "revenue")
        )
    )


def build_order_lifecycles(raw_orders: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Build one row per order with its first and last event times and the time it first reached each status.

    Events come from raw loads and timestamped change feed records. Only minimum and maximum timestamps are kept, so
    duplicate events do not affect the result.
    """
    events = raw_orders.select(
        "order_id", "order_status", col(INGESTED_AT).alias("at")
    ).union(order_feed.select("order_id", "order_status", "changed_at"))
    status_timestamps = (
        F.min(when(col("order_status") == code, col("at"))).alias(f"{status}_at")
        for status, code in ORDER_STATUSES.items()
    )
    return (
        events.dropna(subset=["order_id", "at"])
        .groupBy("order_id")
        .agg(
            F.min("at").alias("first_seen_at"),
            F.max("at").alias("last_seen_at"),
            *status_timestamps,
        )
        .withColumn("days_to_complete", datediff("completed_at", "first_seen_at"))
    )


def sales_as_of(sales: RawSales, cutoff: Column) -> RawSales:
    """Return a point-in-time view of the sales, limited to rows ingested before ``cutoff``."""
    before_cutoff = col(INGESTED_AT) < cutoff
    return RawSales(
        sales.order_items.where(before_cutoff),
        sales.orders.where(before_cutoff),
        sales.products.where(before_cutoff),
    )


def restated_revenue(sales: RawSales, closed_at: Column) -> DataFrame:
    """Compare monthly orders and revenue as reported at ``closed_at`` with their current values.

    Only orders dated before ``closed_at`` are included. Corrections and late-arriving orders, lines and products can
    all restate a closed month.
    """

    def select_orders(snapshot: RawSales, reported: bool) -> DataFrame:
        orders = snapshot.per_order("order_date").where(
            col("order_date") < closed_at.cast("date")
        )
        return orders.select(
            month_of("order_date").alias("order_month"),
            "net_amount",
            lit(reported).alias("then"),
        )

    is_reported = col("then")
    return (
        select_orders(sales_as_of(sales, closed_at), reported=True)
        .union(select_orders(sales, reported=False))
        .groupBy("order_month")
        .agg(
            count_if(is_reported).alias("reported_orders"),
            count_if(~is_reported).alias("current_orders"),
            sum_or_zero(when(is_reported, col("net_amount"))).alias("reported_revenue"),
            sum_or_zero(when(~is_reported, col("net_amount"))).alias("current_revenue"),
        )
        .withColumn(
            "restatement",
            round_for_ranking(col("current_revenue") - col("reported_revenue")),
        )
    )

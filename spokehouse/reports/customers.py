"""Customer segmentation, value and duplicate reports. ``sales`` has one row per order that has sales lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import month_index, month_of
from spokehouse.functions.money import round_for_ranking, sum_or_zero
from spokehouse.functions.text import normalise_email, normalise_phone, normalise_text
from spokehouse.marts import kpis
from spokehouse.operators import running
from spokehouse.operators.components import connected_components, link_by_shared_value
from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import stage

SCORE_LEVELS = 5
COMPARED_ATTRIBUTES = ("state", "city", "email_domain")


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer with a customer ID from 1 to 5 on recency, frequency and monetary value, by exact quintile."""
    customer_value = kpis.customer_value(sales.where(isnotnull("customer_id")))
    buyers = stage(
        customer_value.select(
            "customer_id", "last_purchase_date", "purchase_count", "total_revenue"
        )
    )
    measures = {
        "recency_score": unix_date("last_purchase_date"),
        "frequency_score": col("purchase_count"),
        "money_score": round_for_ranking("total_revenue"),
    }
    return buyers.withColumns(_quantile_scores(buyers, measures))


def _quantile_scores(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Build an expression per measure that scores a value by the fraction of rows with a strictly smaller value.

    Scores are monotonic, so each is defined by its lower bound. Only these few thresholds are collected to the driver,
    which avoids joining the rows back to their ranks.
    """
    histogram = (
        df.unpivot(
            [],
            [value.cast("double").alias(name) for name, value in measures.items()],
            "measure",
            "value",
        )
        .where(isnotnull("value"))
        .groupBy("measure", "value")
        .agg(count("*").alias("holders"))
    )
    sorted_histogram = running.sort_into_blocks(
        histogram, ["value"], group_by=["measure"]
    )
    total_counts = sorted_histogram.rows.groupBy("measure").agg(
        F.sum("holders").alias("population")
    )
    thresholds = (
        sorted_histogram.with_preceding(smaller=running.running_sum("holders"))
        .rows.join(broadcast(total_counts), "measure")
        .groupBy(
            "measure",
            expr(f"1 + {SCORE_LEVELS} * smaller div population").alias("score"),
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = {name: lit(None).cast("int") for name in measures}
    for name, score, threshold in thresholds:
        scores[name] = greatest(scores[name], when(measures[name] >= threshold, score))
    return scores


def cohort_value(sales: DataFrame) -> DataFrame:
    """Compute active customers and cumulative revenue per customer by first-purchase month and months elapsed.

    Sales are first aggregated by customer and month, so each window partition has at most one row per month.
    """
    activity = (
        sales.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohorts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("active_customers"), sum_or_zero("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias(
            "value_per_customer"
        ),
    )


def value_by_attribute(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and revenue by state, city and email domain, ignoring case and surrounding spaces."""
    buyers = sales.groupBy("customer_id").agg(
        F.sum("net_amount").alias("spent"), lit(True).alias("bought")
    )
    attributes = [normalise_text(name).alias(name) for name in COMPARED_ATTRIBUTES]
    return (
        customers.where(isnotnull("customer_id"))
        .join(buyers, "customer_id", "left")
        .unpivot(["spent", "bought"], attributes, "attribute_name", "attribute_value")
        .groupBy("attribute_name", "attribute_value")
        .agg(
            count("*").alias("customer_count"),
            count("bought").alias("buyer_count"),
            sum_or_zero("spent").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", try_divide("revenue", "buyer_count"))
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group customer IDs that are linked, directly or transitively, by a shared email or phone number."""
    customers_with_id = customers.where(isnotnull("customer_id"))
    # Emails contain an @ and phone numbers only digits, so they can share a column without collisions.
    contacts = array_compact(array(normalise_email("email"), normalise_phone("phone")))
    nodes = stage(
        customers_with_id.select(
            col("customer_id").alias("node"), contacts.alias("contacts")
        )
    )
    components = connected_components(
        link_by_shared_value(nodes.select("node", explode("contacts").alias("value")))
    )
    duplicate_counts = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("others")
    )
    customer_groups = nodes.join(components, "node", "left").select(
        col("node").alias("customer_id"),
        coalesce("component", "node").alias("group_id"),
    )
    return lookup(customer_groups, duplicate_counts, "group_id").select(
        "customer_id", "group_id", (zeroifnull("others") + 1).alias("group_size")
    )

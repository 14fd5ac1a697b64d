"""Approximate single-pass reports that keep a bounded-size sketch per group instead of shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    nanvl,
    percentile_approx,
    transform,
    when,
)

from spokehouse.functions.dates import month_of
from spokehouse.reports.sales import with_grand_total

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%, and stays small at low cardinality.
SKETCH_BITS = 14
# There is one order sketch per customer, so these use fewer registers, with an error of about 1.6%.
ORDER_SKETCH_BITS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0005


def customer_value(lines: DataFrame) -> DataFrame:
    """Return each buyer's exact revenue, estimated order count and resulting average order value."""
    order_count = hll_sketch_estimate(hll_sketch_agg("order_id", ORDER_SKETCH_BITS))
    customer_value = lines.groupBy("customer_id").agg(
        F.sum("net_amount").alias("total_revenue"),
        greatest(order_count, lit(1)).alias("purchase_estimate"),
    )
    return customer_value.withColumn(
        "avg_order_value", col("total_revenue") / col("purchase_estimate")
    )


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall, from one row per order.

    Distinct counts are not additive, but sketches can be merged, so coarser grains do not rescan the sales.
    """
    sketches = (
        sales.dropna(subset=["customer_id", "store_id", "order_date"])
        .groupBy("store_id", month_of("order_date").alias("order_month"))
        .agg(
            F.sum("line_count").alias("lines"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    estimates = sketches.cube("store_id", "order_month").agg(
        get(
            lit(["store_month", "store", "month", "total"]), grouping_id().cast("int")
        ).alias("grain"),
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )
    return with_grand_total(
        estimates, ["store_id", "order_month"], counts=["line_count", "buyer_estimate"]
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store, from one row per order."""
    # NaN ranks above every other amount, but the sketch cannot order it, so substitute infinity.
    order_value = nanvl("net_amount", lit(math.inf))
    store_stats = (
        sales.where(isnotnull("net_amount"))
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            F.max("net_amount").alias("greatest"),
            percentile_approx(
                order_value, list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
            ).alias("quantiles"),
        )
    )
    quantiles = transform(
        "quantiles",
        lambda value: when(value < math.inf, value).otherwise(col("greatest")),
    )
    return store_stats.select(
        "store_id",
        "order_count",
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of sales lines, with estimated line counts.

    Less frequent products may be included, but none below half of ``min_share``. The sketch tracks enough items to
    keep its error well under a quarter of ``min_share``, and the threshold is halfway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    summary = lines.agg(
        expr(f"approx_top_k(product_id, {top_k}, {max_tracked})").alias("top"),
        count("*").alias("all_lines"),
    )
    return (
        summary.select("all_lines", inline("top").alias("product_id", "line_estimate"))
        .where(col("line_estimate") >= 0.75 * min_share * col("all_lines"))
        .drop("all_lines")
    )

"""Staff sales and management hierarchy reports. ``sales_df`` has one row per order that has sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from spokehouse.functions.money import round_for_ranking, sum_or_zero
from spokehouse.operators import running
from spokehouse.operators.hierarchy import compute_root_paths, compute_subtree_totals
from spokehouse.operators.joins import lookup


def rank_staff_by_revenue(sales_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Rank the staff with sales in each store by revenue. Ties share a rank."""
    staff_sales_df = (
        sales_df.dropna(subset=["store_id", "staff_id"])
        .groupBy("store_id", "staff_id")
        .agg(
            count("*").alias("order_count"), sum_or_zero("net_amount").alias("revenue")
        )
        .withColumn("score", round_for_ranking("revenue"))
    )
    sorted_blocks = running.sort_into_blocks(
        staff_sales_df,
        ["score", "staff_id"],
        group_by=["store_id"],
        descending=["score"],
    )
    ranks_df = (
        sorted_blocks.with_preceding(ahead=running.running_sum(lit(1)))
        .rows.groupBy("store_id", "score")
        .agg((F.min("ahead") + 1).cast("int").alias("store_rank"))
    )
    ranked_df = lookup(sorted_blocks.rows, ranks_df, ["store_id", "score"])
    return lookup(
        ranked_df, staff_df.select("staff_id", "full_name"), "staff_id"
    ).select(
        "store_id", "staff_id", "full_name", "order_count", "revenue", "store_rank"
    )


def build_reporting_chains(staff_df: DataFrame) -> DataFrame:
    """Return each staff member's root manager, depth and path from the root. ``loops`` flags chains that hit a cycle."""
    return compute_root_paths(_to_hierarchy_nodes(staff_df)).select(
        col("id").alias("staff_id"),
        get("path", 0).alias("head_id"),
        (array_size("path") - 1).alias("depth"),
        array_join("path", ">").alias("chain_ids"),
        isnull("path").alias("loops"),
    )


def team_revenue(sales_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return each staff member's own revenue and the size and revenue of their team (self plus all descendants)."""
    own_revenue_df = sales_df.groupBy(col("staff_id").alias("id")).agg(
        F.sum("net_amount").alias("amount")
    )
    nodes_df = (
        _to_hierarchy_nodes(staff_df)
        .join(own_revenue_df, "id", "left")
        .withColumn("amount", zeroifnull("amount"))
    )
    teams_df = compute_subtree_totals(nodes_df).select("id", "size", "amount", "total")
    return teams_df.toDF("staff_id", "team_size", "own_revenue", "team_revenue")


def _to_hierarchy_nodes(staff_df: DataFrame) -> DataFrame:
    return (
        staff_df.where(isnotnull("staff_id"))
        .select("staff_id", "manager_id")
        .toDF("id", "parent")
    )

"""Sales reports by order, store, product and day.

Reports take either ``lines_df`` (one row per sales line) or ``sales_df`` (one row per order that has sales lines).
Those that also take ``products_df`` exclude lines with no matching product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
    year,
    zeroifnull,
)

from spokehouse.functions.dates import month_index, month_of
from spokehouse.functions.money import round_for_ranking, sum_or_zero
from spokehouse.marts import kpis, star
from spokehouse.operators import running
from spokehouse.operators.joins import lookup, union_all
from spokehouse.operators.pairs import (
    estimate_pair_count,
    find_repeated_pairs,
    basket_size_histogram,
)
from spokehouse.sizing import sized_for
from spokehouse.storage.scratch import stage


def totals_per_order(priced_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line count, product count and totals of each order. Counts are zero for orders without lines."""
    totals_df = priced_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("gross_total"),
        F.sum("net_amount").alias("net_total"),
    )
    headers_df = orders.where(isnotnull("order_id")).select(
        "order_id", "customer_id", "order_date"
    )
    return headers_df.join(totals_df, "order_id", "left").fillna(
        0, ["line_count", "product_count"]
    )


def revenue_by_store_and_month(sales_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return order count and revenue per store and month, with revenue for the same month of the prior year."""
    monthly_df = sales_df.groupBy(
        "store_id", month_of("order_date").alias("order_month")
    ).agg(F.count("*").alias("order_count"), F.sum("net_amount").alias("revenue"))
    prior_year_window = (
        Window.partitionBy("store_id")
        .orderBy(month_index("order_month"))
        .rangeBetween(-12, -12)
    )
    monthly_df = monthly_df.withColumn(
        "revenue_year_before",
        when(isnotnull("order_month"), F.max("revenue").over(prior_year_window)),
    )
    return lookup(
        monthly_df, stores_df.select("store_id", "store_name"), "store_id"
    ).select(
        "store_id",
        "order_month",
        "store_name",
        "order_count",
        "revenue",
        "revenue_year_before",
    )


def with_grand_total(df: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Ensure aggregates by ``grain`` and ``keys`` include a ``total`` row, with zero counts and null sums if empty."""
    placeholder_df = df.sparkSession.range(1).select(
        lit("total").alias("grain"), *(lit(0).alias(n) for n in counts)
    )
    measures = [name for name in df.columns if name not in ("grain", *keys)]
    return (
        union_all([df, placeholder_df])
        .groupBy("grain", *keys)
        .agg(*(F.max(name).alias(name) for name in measures))
    )


def revenue_by_category_and_brand(
    lines_df: DataFrame,
    products_df: DataFrame,
    brands_df: DataFrame,
    categories_df: DataFrame,
) -> DataFrame:
    """Roll up orders, units and revenue by category and brand. ``grain`` distinguishes subtotals from null ids.

    Grouping sets are expanded with ``stack`` because, unlike ``rollup``, it keeps lines partitioned by order. Each
    order is then counted once per level without another shuffle.
    """
    grouping_sets_expr = """
        stack(3, 'brand', category_id, brand_id, 'category', category_id, null, 'total', null, null)
        AS (grain, category_id, brand_id)
    """
    totals_df = (
        lookup(
            lines_df,
            products_df.select("product_id", "category_id", "brand_id"),
            "product_id",
            "inner",
        )
        .select(
            "order_id",
            "quantity",
            "gross_amount",
            "net_amount",
            expr(grouping_sets_expr),
        )
        .groupBy("grain", "category_id", "brand_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("gross_amount").alias("gross_revenue"),
            F.sum("net_amount").alias("net_revenue"),
        )
    )
    dimension_cols = ("grain", "category_id", "brand_id", "category_name", "brand_name")
    totals_df = with_grand_total(
        totals_df, ["category_id", "brand_id"], counts=["order_count"]
    )
    enriched_df = star.with_brand_and_category_names(
        totals_df, brands_df, categories_df
    )
    return enriched_df.select(
        *dimension_cols, "order_count", "units", "gross_revenue", "net_revenue"
    )


def top_products_by_category(
    lines_df: DataFrame, products_df: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` best-selling products per category and year.

    Spark applies the rank limit in each task before the shuffle, so no single task sorts all of a large category.
    """
    totals_df = (
        lines_df.where(isnotnull("order_date") & isnotnull("net_amount"))
        .groupBy("product_id", year("order_date").alias("order_year"))
        .agg(F.sum("net_amount").alias("total_sales"))
    )
    rank = row_number().over(
        Window.partitionBy("category_id", "order_year").orderBy(
            *kpis.sales_rank_order()
        )
    )
    return (
        totals_df.join(
            products_df.select("product_id", "category_id", "product_name"),
            "product_id",
        )
        .select(
            "category_id",
            "order_year",
            rank.alias("sales_rank"),
            "product_id",
            "product_name",
            "total_sales",
        )
        .where(col("sales_rank") <= count)
    )


def revenue_shares(product_sales_df: DataFrame) -> DataFrame:
    """Rank products with positive ``total_sales``, with their individual and cumulative share of those sales."""
    sales_col = col("total_sales")
    totals_df = product_sales_df.withColumn(
        "total_sales", round_for_ranking(sales_col)
    ).where(sales_col > 0)
    sorted_blocks = running.sort_into_blocks(
        totals_df, ["total_sales", "product_id"], descending=["total_sales"]
    )
    grand_total = sorted_blocks.rows.agg(F.sum(sales_col)).scalar()
    return sorted_blocks.with_preceding(
        better=running.running_sum(lit(1)), better_sales=running.running_sum(sales_col)
    ).rows.select(
        "product_id",
        (col("better") + 1).alias("sales_rank"),
        sales_col,
        (sales_col / grand_total).alias("revenue_share"),
        ((col("better_sales") + sales_col) / grand_total).alias("cumulative_share"),
    )


def revenue_trend(lines_df: DataFrame) -> DataFrame:
    """Return revenue for every day from the first sale to the last, with a seven-day moving average and running total.

    The windows are unpartitioned, but process only one row per day regardless of sales volume.
    """
    date_window = Window.orderBy("order_date")
    daily_df = (
        lines_df.where(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(sum_or_zero("net_amount").alias("revenue"))
    )
    gap_days = zeroifnull(
        datediff(lead("order_date").over(date_window), "order_date") - 1
    )
    gap_filled_df = (
        daily_df.withColumn("idle_days", gap_days)
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .select(
            date_add("order_date", "offset").alias("order_date"),
            when(col("offset") == 0, col("revenue"))
            .otherwise(0.0)
            .alias("daily_revenue"),
        )
    )
    return gap_filled_df.withColumns(
        {
            "mean_7_days": avg("daily_revenue").over(date_window.rowsBetween(-6, 0)),
            "running_revenue": F.sum("daily_revenue").over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def shipping_by_store_and_month(orders_df: DataFrame) -> DataFrame:
    """Return total, shipped and late order counts and the average days to ship per store and order month."""
    days_to_ship = datediff("shipped_date", "order_date")
    return (
        orders_df.where(isnotnull("order_id"))
        .groupBy("store_id", month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("shipped_date").alias("shipped_count"),
            count_if(col("shipped_date") > col("required_date")).alias("late_count"),
            avg(when(days_to_ship >= 0, days_to_ship)).alias("mean_days_to_ship"),
        )
    )


def product_affinities(lines_df: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift`` (observed / expected frequency)."""
    basket_items_df = stage(
        lines_df.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    size_histogram = basket_size_histogram(basket_items_df)
    with sized_for(lines_df.sparkSession, estimate_pair_count(size_histogram)):
        pairs_df = find_repeated_pairs(basket_items_df, histogram=size_histogram).toDF(
            "product_a", "product_b", "pair_orders"
        )
        item_counts_df = basket_items_df.groupBy("item").count()
        for side in ("a", "b"):
            pairs_df = lookup(
                pairs_df,
                item_counts_df.toDF(f"product_{side}", f"orders_{side}"),
                f"product_{side}",
            )
        lift = (
            col("pair_orders")
            / col("orders_a")
            * sum(size_histogram.values())
            / col("orders_b")
        )
        return stage(
            pairs_df.select("product_a", "product_b", "pair_orders", lift.alias("lift"))
        )

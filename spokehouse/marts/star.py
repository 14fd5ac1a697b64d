"""Dimension and fact tables, built from cleaned entities (one row per business key)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from spokehouse.functions.dates import run_timestamp
from spokehouse.functions.money import gross_amount, net_amount
from spokehouse.operators.joins import lookup, filter_known_ids

# The output columns of each table, in order.
DIM_PRODUCTS = (
    "product_id",
    "product_name",
    "brand_id",
    "brand_name",
    "category_id",
    "category_name",
    "model_year",
    "list_price",
)
DIM_CUSTOMERS = (
    "customer_id",
    "full_name",
    "city",
    "state",
    "zip_code",
    "phone",
    "email_domain",
)
DIM_STORES = (
    "store_id",
    "store_name",
    "city",
    "state",
    "street",
    "zip_code",
    "phone",
    "email",
)
DIM_STAFFS = ("staff_id", "full_name", "manager_id", "store_id", "email")
FACT_SALES = (
    "order_id",
    "product_id",
    "store_id",
    "customer_id",
    "staff_id",
    "quantity",
    "gross_amount",
    "discount",
    "net_amount",
    "order_date",
    "required_date",
    "shipped_date",
    "status",
)
FACT_INVENTORY = ("store_id", "product_id", "quantity")

SNAPSHOT_AT = "last_updated"

ORDER_HEADER = (
    "order_id",
    "store_id",
    "customer_id",
    "staff_id",
    "order_date",
    "required_date",
    "shipped_date",
    "order_status",
)


def with_brand_and_category_names(
    df: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``brand_name`` and ``category_name``; a null or unmatched ID gives a null name."""
    df = lookup(df, brands.select("brand_id", "brand_name"), "brand_id")
    return lookup(df, categories.select("category_id", "category_name"), "category_id")


def product_dimension(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the product dimension, with brand and category names."""
    return with_brand_and_category_names(products, brands, categories).select(
        *DIM_PRODUCTS
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with the email reduced to its domain."""
    return customers.select(*DIM_CUSTOMERS)


def store_dimension(stores: DataFrame) -> DataFrame:
    """Build the store dimension, with location and contact details."""
    return stores.select(*DIM_STORES)


def staff_dimension(staffs: DataFrame) -> DataFrame:
    """Build the staff dimension. The manager and store foreign keys are not validated."""
    return staffs.select(*DIM_STAFFS)


def filter_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose ``product_id`` exists in ``products``. Only IDs are read, so products may be raw or cleaned."""
    return filter_known_ids(df, products, "product_id")


def with_amounts(order_items: DataFrame) -> DataFrame:
    """Add ``gross_amount`` and ``net_amount`` to the order lines."""
    return order_items.withColumns(
        {"gross_amount": gross_amount(), "net_amount": net_amount()}
    )


def build_priced_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Filter the order lines to known products and add their amounts."""
    return with_amounts(filter_known_products(order_items, products))


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the header columns present in ``orders``, renaming ``order_status`` to ``status``."""
    header_columns = (name for name in ORDER_HEADER if name in orders.columns)
    return orders.select(*header_columns).withColumnRenamed("order_status", "status")


def build_sales_lines(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the order lines that have a matching order and product, with amounts and order header columns added."""
    # Compute the amounts after the join to avoid shuffling them.
    return with_amounts(
        lookup(
            filter_known_products(order_items, products),
            select_order_headers(orders),
            "order_id",
            "inner",
        )
    )


def order_amounts(lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into ``net_amount`` and ``line_count`` per order."""
    return lines.groupBy("order_id").agg(
        F.sum("net_amount").alias("net_amount"), count("*").alias("line_count")
    )


def sales_fact(lines: DataFrame) -> DataFrame:
    """Select the output columns of the sales fact table."""
    return lines.select(*FACT_SALES)


def inventory_fact(stocks: DataFrame, taken_at: datetime | None = None) -> DataFrame:
    """Return units on hand per store and product, with the snapshot timestamp as ``last_updated``."""
    return stocks.select(*FACT_INVENTORY, run_timestamp(taken_at).alias(SNAPSHOT_AT))


def with_reject_reasons(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines with a null or unmatched order or product ID, each with the first applicable ``reason``.

    Only IDs are compared, so all three inputs may be raw or cleaned.
    """
    lines = order_items
    for key, parent_df in (("product_id", products), ("order_id", orders)):
        lines = lookup(
            lines,
            parent_df.select(key).distinct().withColumn(f"known_{key}", lit(True)),
            key,
        )
    reason = (
        when(isnull("order_id"), "null_order")
        .when(isnull("known_order_id"), "unknown_order")
        .when(isnull("product_id"), "null_product")
        .when(isnull("known_product_id"), "unknown_product")
    )
    return lines.select(*order_items.columns, reason.alias("reason")).where(
        isnotnull("reason")
    )


def reject_fact(rejects: DataFrame) -> DataFrame:
    """Select the output columns of the rejected lines, with the affected revenue as ``net_amount``."""
    return rejects.select(
        "order_id",
        "product_id",
        "order_item_id",
        "reason",
        net_amount().alias("net_amount"),
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, staffs: DataFrame
) -> DataFrame:
    """Join store, staff and customer attributes to order headers, which have far fewer rows than order lines."""
    dimensions_by_key = {
        "store_id": stores.select("store_id", "store_name"),
        "staff_id": staffs.select("staff_id", col("full_name").alias("staff_name")),
        "customer_id": customers.select(
            "customer_id",
            col("full_name").alias("customer_name"),
            col("state").alias("customer_state"),
            "email_domain",
        ),
    }
    for key, dimension in dimensions_by_key.items():
        orders = lookup(orders, dimension, key)
    return orders


def denormalize_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join product attributes to lines that have :func:`enrich_orders` columns, for tools that cannot join."""
    # Join products last to avoid shuffling the long product names again.
    product_names = products.select(
        "product_id", "product_name", "brand_name", "category_name"
    )
    return lookup(lines, product_names, "product_id", "inner").select(
        "order_id",
        "product_id",
        "order_item_id",
        "order_date",
        "status",
        "quantity",
        "net_amount",
        "product_name",
        "brand_name",
        "category_name",
        "customer_name",
        "customer_state",
        "email_domain",
        "store_name",
        "staff_name",
    )

"""Gold-layer jobs that build a table or report from the raw rows in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from spokehouse.cleaning.clean import clean
from spokehouse.concurrency import run_steps_concurrently
from spokehouse.entities import CUSTOMERS, PROCESSED_AT
from spokehouse.functions.dates import wall_time
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.marts import history, kpis, star, surrogates
from spokehouse.operators.joins import union_all
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.scratch import stage


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, with brand and category names."""
    return _gold_table(
        "dim_products", _build_product_dimension(Dataset(spark, data_dir))
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, with the email reduced to its domain."""
    return _gold_table(
        "dim_customers",
        star.customer_dimension(Dataset(spark, data_dir).current("customers")),
    )


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension, for point-in-time joins between sales and addresses."""
    periods = history.build_customer_dimension_history(
        Dataset(spark, data_dir).raw("customers")
    )
    return _gold_table("dim_customers_history", periods)


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the store dimension, with location and contact details."""
    return _gold_table(
        "dim_stores", star.store_dimension(Dataset(spark, data_dir).current("stores"))
    )


def dim_staffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff dimension, with manager and store foreign keys."""
    return _gold_table(
        "dim_staffs", star.staff_dimension(Dataset(spark, data_dir).current("staffs"))
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table: one row per current order line with a matching order and product."""
    return _gold_table(
        "fact_sales", star.sales_fact(Dataset(spark, data_dir).sales().lines())
    )


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory snapshot: units on hand per store and product."""
    snapshot = star.inventory_fact(Dataset(spark, data_dir).current("stocks"))
    return _gold_table("fact_inventory", snapshot).drop(star.SNAPSHOT_AT)


def fact_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time each order first reached each status, which the current order record does not retain."""
    dataset = Dataset(spark, data_dir)
    return _gold_table(
        "fact_order_lifecycle",
        history.build_order_lifecycles(
            dataset.raw("orders"), dataset.table("order_feed")
        ),
    )


def fact_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines excluded from the sales fact table, with the reject reason and affected revenue."""
    return _gold_table(
        "fact_sales_rejects", Dataset(spark, data_dir).sales().rejected_lines()
    )


def sales_star_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact and its four dimensions as one denormalized table for dashboards."""
    dataset = Dataset(spark, data_dir)
    dimensions = (
        dataset.current("customers"),
        dataset.current("stores"),
        dataset.current("staffs"),
    )
    lines = dataset.sales().described_lines(
        lambda orders: star.enrich_orders(orders, *dimensions)
    )
    return _gold_table(
        "sales_star_extract",
        star.denormalize_sales(lines, _build_product_dimension(dataset)),
    )


def kpi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write net revenue per order date."""
    return _gold_table(
        "kpi_daily_revenue",
        kpis.daily_revenue(Dataset(spark, data_dir).sales().lines("order_date")),
    )


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write net sales per product and return all rows sorted by sales, descending."""
    totals = _gold_table(
        "kpi_top_products", Dataset(spark, data_dir).sales().per_product()
    )
    return totals.orderBy(desc_nulls_last("total_sales"), "product_id")


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products, with their rank and name."""
    dataset = Dataset(spark, data_dir)
    return kpis.get_top_products(
        dataset.sales().per_product(),
        dataset.current("products", "product_name"),
        count=10,
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer lifetime value and attributes, computed from the stored sales fact and silver customers."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.isolated(spark)
    sales, customers = run_steps_concurrently(
        spark,
        lambda: lakehouse.gold.replace(
            "fact_sales", star.sales_fact(dataset.sales().lines())
        ),
        lambda: lakehouse.silver.replace(
            "customers", clean(dataset.raw("customers"), CUSTOMERS)
        ),
    )
    return lakehouse.gold.replace(
        "customer_ltv", kpis.compute_enriched_customer_value(sales, customers)
    ).drop(PROCESSED_AT)


def revenue_restatements(
    spark: SparkSession, data_dir: str, closed_at: str = "2024-07-01"
) -> DataFrame:
    """Return the revenue change from late-arriving rows and corrections for each month before ``closed_at``."""
    return history.restated_revenue(
        Dataset(spark, data_dir).sales(), wall_time(closed_at)
    )


def revenue_by_state_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the customer's state at order time with revenue by their current state."""
    dataset = Dataset(spark, data_dir)
    return history.revenue_by_state(
        dataset.sales().per_order("customer_id", "order_date"), dataset.raw("customers")
    )


def star_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    runs_as_of: tuple[str | None, ...] = ("2024-07-01", None),
) -> DataFrame:
    """Load a star schema with surrogate keys over several runs and return sales per dimension member after each run.

    Each run reads the raw rows ingested before its cutoff in ``runs_as_of``, or all rows if the cutoff is ``None``.
    """
    layouts = {name: MERGE_LAYOUTS[name] for name in ("dim_customers", "dim_products")}
    gold = Lakehouse.isolated(spark, layouts).gold
    snapshots = []
    for run_no, dataset in enumerate(
        map(Dataset(spark, data_dir).as_of, runs_as_of), start=1
    ):
        dimensions = {
            "dim_customers": star.customer_dimension(dataset.current("customers")),
            "dim_products": _build_product_dimension(dataset),
            "dim_staffs": star.staff_dimension(dataset.current("staffs")),
            "dim_stores": star.store_dimension(dataset.current("stores")),
        }
        surrogates.load_keyed_star(gold, dimensions, dataset.sales())
        snapshots.append(
            stage(
                surrogates.sales_by_member(gold).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        )
    return union_all(snapshots)


def _build_product_dimension(dataset: Dataset) -> DataFrame:
    return star.product_dimension(
        dataset.current("products"),
        dataset.current("brands"),
        dataset.current("categories"),
    )


def _gold_table(name: str, rows: DataFrame) -> DataFrame:
    return Lakehouse.isolated(rows.sparkSession).gold.replace(name, rows)

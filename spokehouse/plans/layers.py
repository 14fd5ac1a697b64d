"""Build the silver and gold layers, and run all three layers in order."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from spokehouse.cleaning.clean import clean, get_raw_column_mapping
from spokehouse.entities import ENTITIES
from spokehouse.ingest.load import LoadOptions, load_landing_area, read_records
from spokehouse.lakehouse import Lakehouse
from spokehouse.marts import kpis, star
from spokehouse.sizing import count_all, sized_for

KPI_KEYS = {
    "kpi_daily_revenue": "order_date",
    "kpi_top_products": "product_id",
    "customer_ltv": "customer_id",
}


def run_layers(
    house: Lakehouse,
    landing_dir: str,
    checkpoint_dir: str,
    options: LoadOptions = LoadOptions(),
) -> dict[str, DataFrame]:
    """Load new files into bronze, then rebuild silver and gold, and return the gold tables by name.

    Each layer starts only after the previous one succeeds. A rerun with the same arguments loads only newly landed
    files. Rows are timestamped by their source file, so later files take precedence when loading a backlog.
    """
    load_landing_area(house.bronze, landing_dir, checkpoint_dir, options)
    run_at = datetime.now(timezone.utc)
    build_silver(house, run_at)
    return build_gold(house, run_at)


def build_silver(
    house: Lakehouse, run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite each entity's silver table with its cleaned bronze rows, and return the tables by name."""
    run_at = run_at or datetime.now(timezone.utc)
    house.bronze.create()
    raw = {name: read_records(house.bronze, name) for name in ENTITIES}
    cleaned = {
        name: clean(raw[name], entity, processed_at=run_at)
        for name, entity in ENTITIES.items()
    }
    with sized_for(house.silver.spark, count_all(raw.values())):
        return house.silver.replace_tables(cleaned)


def build_gold(
    house: Lakehouse, run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite the four dimension, two fact and three KPI tables, and return them by name.

    The KPIs read the stored sales fact table, so its joins run only once.
    """
    silver = read_silver(house)
    with sized_for(house.gold.spark, count_all(silver.values())):
        star_schema = house.gold.replace_tables(build_star_tables(silver, run_at))
        return star_schema | house.gold.replace_tables(
            build_kpi_tables(star_schema["fact_sales"], silver)
        )


def read_silver(house: Lakehouse) -> dict[str, DataFrame]:
    """Return the silver tables by name, dropping the columns used only for merges."""
    house.silver.create()
    return {
        name: house.silver.read(name).drop(*get_raw_column_mapping(entity).values())
        for name, entity in ENTITIES.items()
    }


def build_star_tables(
    silver: Mapping[str, DataFrame], run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the DataFrames for the two fact and four dimension tables."""
    # A sort-merge join clusters lines by order, which improves compression and lets the KPIs aggregate them locally.
    orders = silver["orders"].hint("merge")
    sales = star.sales_fact(
        star.build_sales_lines(silver["order_items"], orders, silver["products"])
    )
    return {"fact_sales": sales} | build_descriptive_tables(silver, run_at)


def build_descriptive_tables(
    silver: Mapping[str, DataFrame], run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the gold DataFrames that do not depend on sales: the dimensions and the inventory snapshot."""
    return {
        "fact_inventory": star.inventory_fact(silver["stocks"], run_at),
        "dim_products": star.product_dimension(
            silver["products"], silver["brands"], silver["categories"]
        ),
        "dim_customers": star.customer_dimension(silver["customers"]),
        "dim_stores": star.store_dimension(silver["stores"]),
        "dim_staffs": star.staff_dimension(silver["staffs"]),
    }


def build_kpi_tables(
    fact_sales: DataFrame, silver: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the DataFrames for the three KPI tables."""
    return {
        "kpi_daily_revenue": kpis.daily_revenue(fact_sales),
        "kpi_top_products": kpis.product_sales(fact_sales),
        "customer_ltv": kpis.compute_enriched_customer_value(
            fact_sales, silver["customers"]
        ),
    }

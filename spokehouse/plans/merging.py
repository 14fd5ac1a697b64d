"""Merge new data incrementally through all three layers, for histories too large to rebuild on every run.

The result matches a full rebuild. Open the lakehouse with ``MERGE_LAYOUTS`` so that a run reads and rewrites only the
ID range partitions affected by its files. The silver merge marks those partitions as pending before changing them, and
the gold update clears them only on completion, so the next run recovers from a failed one.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokehouse.changes.rollups import Rollup
from spokehouse.cleaning.clean import clean_incremental_batch, get_raw_column_mapping
from spokehouse.concurrency import run_concurrently, run_steps_concurrently
from spokehouse.entities import CUSTOMERS, ENTITIES, Entity
from spokehouse.ingest.load import (
    LINEAGE_COLUMNS,
    LoadOptions,
    load_landing_area,
    read_records,
    stream_bronze,
)
from spokehouse.lakehouse import Lakehouse
from spokehouse.marts import kpis, star
from spokehouse.operators.joins import lookup
from spokehouse.storage.filesystem import join_path
from spokehouse.storage.footprint import read_matching
from spokehouse.streaming.runner import StreamRun
from spokehouse.streaming.tables import maintain_silver

# Silver table of each ``entity`` and ``partition`` changed since the last gold update. Null means all partitions.
PENDING_PARTITIONS = "pending_partitions"
# Gold table of the IDs of order lines that have no matching product yet.
LINES_AWAITING_PRODUCT = "lines_awaiting_product"
# Gold table of the keys of sales replaced in the fact table, retained until the KPIs are refreshed.
REPLACED_SALES = "replaced_sales"

# Gold tables derived row by row from silver, mapped to their builder and source entities (primary entity first).
_DESCRIPTIVE_TABLES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "fact_inventory": (star.inventory_fact, ("stocks",)),
    "dim_products": (star.product_dimension, ("products", "brands", "categories")),
    "dim_customers": (star.customer_dimension, ("customers",)),
    "dim_stores": (star.store_dimension, ("stores",)),
    "dim_staffs": (star.staff_dimension, ("staffs",)),
}
_SALES_TABLES = ("fact_sales", "kpi_daily_revenue", "kpi_top_products", "customer_ltv")
_SALE_KEYS = ("order_id", "order_date", "product_id", "customer_id")

PendingPartitions = Mapping[str, set | None]


def merge_layers(
    house: Lakehouse,
    landing_dir: str,
    checkpoint_dir: str,
    options: LoadOptions = LoadOptions(),
) -> dict[str, DataFrame]:
    """Load new files into bronze, merge their rows into silver, update gold, and return the gold tables by name."""
    load_landing_area(house.bronze, landing_dir, checkpoint_dir, options)
    merge_silver(house, checkpoint_dir)
    return update_gold(house)


def merge_silver(house: Lakehouse, checkpoint_dir: str) -> dict[str, DataFrame]:
    """Clean the bronze rows added since the last run, merge them into silver, and return the tables by name."""
    house.bronze.create()
    pending_table = house.silver.create().table(PENDING_PARTITIONS)
    write_lock = threading.Lock()

    def merge_entity(entity: Entity) -> DataFrame:
        table = house.silver.table(entity.name)
        is_range_partitioned = (
            table.is_placed_by(entity.keys) and table.partitioning.data_type == "int"
        )
        partition = (
            table.partitioning.value()
            if is_range_partitioned
            else lit(None).cast("int")
        )

        def mark_pending(df: DataFrame) -> None:
            with write_lock:
                pending_table.append(
                    df.select(
                        lit(entity.name).alias("entity"), partition.alias("partition")
                    ).distinct()
                )

        # Bronze table names never contain a hyphen, so these checkpoint paths cannot collide with theirs.
        run = StreamRun(join_path(checkpoint_dir, f"silver-{entity.name}"))
        bronze_stream = stream_bronze(house.bronze, entity.name).drop(*LINEAGE_COLUMNS)
        maintain_silver(
            bronze_stream, entity, house, run, before_merge=mark_pending
        ).awaitTermination()
        if not table.exists():
            table.create(
                clean_incremental_batch(
                    read_records(house.bronze, entity.name), entity
                )[0]
            )
        return table.read()

    return run_concurrently(
        house.silver.spark,
        {name: partial(merge_entity, entity) for name, entity in ENTITIES.items()},
    )


def update_gold(house: Lakehouse) -> dict[str, DataFrame]:
    """Propagate pending silver partitions to gold, build any missing tables, and return the gold tables by name."""
    house.gold.create()
    pending_table = house.silver.create().table(PENDING_PARTITIONS)
    # Collects at most one row per silver partition directory.
    pending_rows = (
        pending_table.read().distinct().collect() if pending_table.exists() else []
    )
    by_entity = {
        name: {row.partition for row in pending_rows if row.entity == name}
        for name in ENTITIES
    }
    pending = {
        name: None if None in partitions else partitions
        for name, partitions in by_entity.items()
    }
    updates = {
        name: partial(_update_descriptive_table, house, name, pending)
        for name in _DESCRIPTIVE_TABLES
    }
    run_concurrently(
        house.gold.spark, {"sales": partial(_update_sales, house, pending), **updates}
    )
    if pending_rows:
        pending_table.replace(pending_table.read().limit(0))
    return {
        name: house.gold.read(name) for name in (*_SALES_TABLES, *_DESCRIPTIVE_TABLES)
    }


def _update_descriptive_table(
    house: Lakehouse, name: str, pending: PendingPartitions
) -> None:
    build_table, (primary_entity, *lookups) = _DESCRIPTIVE_TABLES[name]
    target = house.gold.table(name)
    source = house.silver.table(primary_entity)
    changed = [
        entity for entity in (primary_entity, *lookups) if pending[entity] != set()
    ]
    if changed or not target.exists():
        is_incremental = (
            changed == [primary_entity]
            and target.exists()
            and target.partitioning == source.partitioning
        )
        partitions = pending[primary_entity] if is_incremental else None
        target.replace_partitions(
            build_table(source.read(partitions), *map(house.silver.read, lookups)),
            partitions,
        )


def _update_sales(house: Lakehouse, pending: PendingPartitions) -> None:
    """Rebuild the sales partitions affected by order changes or late-arriving products, and refresh the KPIs."""
    order_items, orders, products = map(
        house.silver.table, ("order_items", "orders", "products")
    )
    fact = house.gold.table("fact_sales")
    replaced_sales = house.gold.table(REPLACED_SALES)
    layout = fact.partitioning
    if (
        layout is None
        or layout.sources != ["order_id"]
        or {order_items.partitioning, orders.partitioning} != {layout}
    ):
        raise ValueError(
            "orders, order_items and fact_sales must share one partitioning by order_id"
        )
    awaiting_product = house.gold.table(LINES_AWAITING_PRODUCT, layout)
    stale_partitions = None
    tables_exist = awaiting_product.exists() and all(
        house.gold.table(name).exists() for name in _SALES_TABLES
    )
    if tables_exist and None not in (pending["orders"], pending["order_items"]):
        newly_matched = lookup(
            awaiting_product.read(),
            products.read(pending["products"]),
            "product_id",
            "left_semi",
        )
        stale_partitions = pending["orders"].union(
            pending["order_items"], *fact.partitions_of(newly_matched)
        )
        if not stale_partitions and pending["customers"] == set():
            return

    lines = order_items.read(stale_partitions)
    sales = star.sales_fact(
        star.build_sales_lines(lines, orders.read(stale_partitions), products.read())
    )
    replaced_sales.append(
        (fact.read(stale_partitions) if fact.exists() else sales.limit(0)).select(
            *_SALE_KEYS
        )
    )
    fact.replace_partitions(sales, stale_partitions)
    _update_kpis(
        house, replaced_sales.read(), fact.read(stale_partitions), pending["customers"]
    )
    replaced_sales.replace(replaced_sales.read().limit(0))
    unmatched = lookup(
        lines.select("order_id", "product_id").dropna(),
        products.read(),
        "product_id",
        "left_anti",
    )
    awaiting_product.replace_partitions(unmatched, stale_partitions)


def _update_kpis(
    house: Lakehouse,
    old_sales: DataFrame,
    new_sales: DataFrame,
    customer_partitions: set | None,
) -> None:
    customers = house.silver.table("customers")
    layout = house.gold.table("fact_sales").partitioning

    def build_customer_ltv(partials: DataFrame) -> DataFrame:
        buyers = read_matching(customers, partials, ["customer_id"]).drop(
            *get_raw_column_mapping(CUSTOMERS).values()
        )
        return kpis.customer_totals(partials).join(buyers, "customer_id", "left")

    daily_rollup = Rollup(
        house.gold, "kpi_daily_revenue", "order_date", layout, kpis.daily_revenue
    )
    product_rollup = Rollup(
        house.gold, "kpi_top_products", "product_id", layout, kpis.product_sales
    )
    ltv_rollup = Rollup(
        house.gold, "customer_ltv", "customer_id", layout, build_customer_ltv
    )
    run_steps_concurrently(
        house.gold.spark,
        lambda: daily_rollup.refresh_ranges(old_sales, new_sales),
        lambda: product_rollup.refresh_ranges(old_sales, new_sales),
        lambda: ltv_rollup.refresh_ranges(
            old_sales, new_sales, more_keys=customers.read(customer_partitions)
        ),
    )

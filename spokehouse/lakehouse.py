"""Catalog schemas, storage locations and partitioning for the bronze, silver and gold tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.concurrency import run_concurrently
from spokehouse.entities import ENTITIES
from spokehouse.functions.literals import sql_literal
from spokehouse.storage import filesystem
from spokehouse.storage.partitioning import Partitioning, by_key_range, by_key_range_for
from spokehouse.storage.scratch import Scratch, register_workspace_cleanup
from spokehouse.storage.targets import Table

LAYERS = ("bronze", "silver", "gold")
BRONZE_LAYOUTS = {
    name: entity.layout for name, entity in ENTITIES.items() if entity.layout
}


def merge_layouts(orders: int | None = None) -> dict[str, Partitioning]:
    """Return the partitioning of upserted silver and gold tables, sized for ``orders`` orders (default: one billion).

    Changes are concentrated in recent IDs, and tables keyed by order share one partitioning scheme, so a batch of
    changes rewrites the same few partitions in each.
    """
    order_partitioning = (
        by_key_range("order_id")
        if orders is None
        else by_key_range_for("order_id", orders)
    )
    return {
        **dict.fromkeys(("orders", "order_items", "fact_sales"), order_partitioning),
        **dict.fromkeys(
            ("customers", "dim_customers", "customer_ltv"), by_key_range("customer_id")
        ),
        **dict.fromkeys(
            ("stocks", "fact_inventory"), by_key_range("product_id", bits=16)
        ),
        **dict.fromkeys(
            ("products", "dim_products", "kpi_top_products"), by_key_range("product_id")
        ),
    }


MERGE_LAYOUTS = merge_layouts()


@dataclass(frozen=True)
class Namespace:
    """The catalog schema for one layer. The name may be catalog-qualified, as in ``retail.silver``."""

    spark: SparkSession
    name: str
    location: str | None = None
    format: str = "parquet"
    layouts: Mapping[str, Partitioning] = field(default_factory=dict)

    def create(self) -> Namespace:
        """Create the schema if it is missing, and register any tables that earlier sessions wrote to its location.

        Registering existing tables lets scheduled runs reuse them without a persistent metastore.
        """
        if self.spark.catalog.databaseExists(self.name):
            return self
        location_clause = (
            f" LOCATION {sql_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}{location_clause}")
        if self.location and filesystem.exists(self.spark, self.location):
            for name in filesystem.list_names(
                self.spark, self.location, folders_only=True
            ):
                self.table(name).register()
        return self

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to a table, which need not exist yet. Partitioning defaults to its entry in ``layouts``."""
        location = filesystem.join_path(self.location, name) if self.location else None
        return Table(
            self.spark,
            f"{self.name}.{name}",
            partitioning or self.layouts.get(name),
            self.format,
            location,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data."""
        return self.create().table(name).replace(df)

    def replace_tables(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently. If any table's schema would change, none is written."""
        self.create()
        for name, df in dfs_by_table.items():
            self.table(name).check_schema(df)
        write_tasks = {
            name: partial(self.table(name).replace, df)
            for name, df in dfs_by_table.items()
        }
        return run_concurrently(self.spark, write_tasks)


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold namespaces of a medallion lakehouse."""

    bronze: Namespace
    silver: Namespace
    gold: Namespace

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        *,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        location: str | None = None,
        format: str = "parquet",
        layouts: Mapping[str, Partitioning] | None = None,
    ) -> Lakehouse:
        """Configure a lakehouse with the given schema names. Nothing is created until a job writes.

        Args:
            location: The root directory for the layers. Defaults to the catalog's managed location.
            format: The table format.
            layouts: The partitioning of silver and gold tables, by name. Fully refreshed tables need none;
                pass :func:`merge_layouts` for tables maintained by upserts.
        """

        def build_namespace(
            layer: str, name: str, table_layouts: Mapping[str, Partitioning] | None
        ) -> Namespace:
            layer_dir = (
                filesystem.join_path(
                    filesystem.to_absolute_path(spark, location), layer
                )
                if location
                else None
            )
            return Namespace(spark, name, layer_dir, format, table_layouts or {})

        return cls(
            build_namespace("bronze", bronze, BRONZE_LAYOUTS),
            build_namespace("silver", silver, layouts),
            build_namespace("gold", gold, layouts),
        )

    @classmethod
    def isolated(
        cls, spark: SparkSession, layouts: Mapping[str, Partitioning] | None = None
    ) -> Lakehouse:
        """Return an empty lakehouse in scratch space, with unique schema names to isolate it from other runs."""
        run_id = uuid.uuid4().hex[:12]
        schemas = {layer: f"{layer}_{run_id}" for layer in LAYERS}
        location = Scratch(spark).path("lakehouse")
        for name in schemas.values():
            register_workspace_cleanup(
                partial(spark.sql, f"DROP SCHEMA IF EXISTS {name} CASCADE")
            )
        return cls.open(spark, **schemas, location=location, layouts=layouts)

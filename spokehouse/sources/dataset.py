"""Read a directory of Parquet tables: ``raw_<entity>.parquet``, the change feeds and the archive of landed files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from spokehouse.cleaning.clean import select_latest_columns, clean_latest_records
from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.functions.dates import wall_time
from spokehouse.lakehouse import Lakehouse, merge_layouts
from spokehouse.marts.raw_sales import RawSales
from spokehouse.sources.archive import LineArchive
from spokehouse.storage.filesystem import join_path, escape_glob
from spokehouse.storage.partitioning import Partitioning

# Explicit schemas avoid a schema inference job that reads file footers whenever a table is opened.
SCHEMAS = {
    **{
        f"raw_{name}": ", ".join(
            map(" ".join, [*entity.columns.items(), (INGESTED_AT, "timestamp_ntz")])
        )
        for name, entity in ENTITIES.items()
    },
    "order_feed": "message_id bigint, order_id bigint, customer_id bigint, order_status int, created_at string,"
    "required_date date, shipped_date date, store_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz",
    "stock_feed": "stock_id bigint, store_id bigint, product_id bigint, quantity int, changed_at timestamp_ntz,"
    "received_at timestamp_ntz",
    "landing_lines": "folder string, file_name string, line_no bigint, line_text string, landed_at timestamp_ntz",
}


@dataclass(frozen=True)
class Dataset:
    """Lazy views over a data directory, from raw tables to derived sales."""

    spark: SparkSession
    folder: str
    loaded_before: str | None = None

    def as_of(self, cutoff: str | None) -> Dataset:
        """Return a view limited to raw rows ingested before ``cutoff``, or an unfiltered view if it is ``None``."""
        return replace(self, loaded_before=cutoff)

    def path(self, table_name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return join_path(self.folder, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            escape_glob(self.path(table_name))
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a file stream. The source needs a directory or glob, and only a glob can match a single file."""
        pattern = join_path(escape_glob(self.folder), f"{{{table_name}.parquet}}")
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(pattern)

    def archive(self, file_filter: Column | None = None) -> LineArchive:
        """Return the archive of landed CSV files, optionally filtered on ``entity`` and ``file_name``."""
        lines_df = self.table("landing_lines").withColumnRenamed("folder", "entity")
        return LineArchive(
            lines_df if file_filter is None else lines_df.where(file_filter)
        )

    def raw(self, entity: str) -> DataFrame:
        """Return all raw rows of an entity, applying the ``loaded_before`` cutoff if set."""
        df = self.table(f"raw_{entity}")
        return (
            df.where(df[INGESTED_AT] < wall_time(self.loaded_before))
            if self.loaded_before
            else df
        )

    def current(self, entity: str, *columns: str) -> DataFrame:
        """Return an entity's latest cleaned row per business key, limited to the key and ``columns`` if given."""
        if columns:
            return select_latest_columns(self.raw(entity), ENTITIES[entity], columns)
        return clean_latest_records(self.raw(entity), ENTITIES[entity])

    def sales(self) -> RawSales:
        """Return the sales derived from the raw order lines, orders and products."""
        return RawSales(
            self.raw("order_items"), self.raw("orders"), self.raw("products")
        )

    def merge_layouts(self) -> dict[str, Partitioning]:
        """Return partition layouts for merge target tables, sized by this dataset's order count."""
        return merge_layouts(orders=self.raw("orders").count())

    def lakehouse(
        self,
        layouts: Mapping[str, Partitioning] | None = None,
        entities: Iterable[str] = tuple(ENTITIES),
    ) -> Lakehouse:
        """Create an isolated lakehouse, registering the raw tables of ``entities`` in place as its bronze tables."""
        lakehouse = Lakehouse.isolated(self.spark, layouts)
        bronze = replace(lakehouse.bronze, layouts={}).create()
        for name in entities:
            replace(bronze.table(name), location=self.path(f"raw_{name}")).register(
                self.raw(name).schema
            )
        return replace(lakehouse, bronze=bronze)

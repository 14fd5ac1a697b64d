"""Queries that build tables from a data directory, run a maintenance job and report the resulting state."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
)

from spokehouse.concurrency import run_concurrently
from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.ingest import audit
from spokehouse.ingest.load import LINEAGE_COLUMNS, BronzeLoader, LoadOptions
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.maintenance.compaction import DEFAULT_FILE_BYTES, compact
from spokehouse.maintenance.erasure import (
    erase_customers,
    find_inactive_customers,
    get_pii_tables,
)
from spokehouse.maintenance.withdrawal import withdraw_files
from spokehouse.marts import kpis, star
from spokehouse.operators.joins import union_all
from spokehouse.plans.layers import run_layers
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.scratch import Scratch, stage


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    compacted_at: str = "2024-07-01",
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Load files from before ``compacted_at`` in small batches, compact bronze, load the rest and profile each file."""
    archive = Dataset(spark, data_dir).archive(col("entity").isin(*ENTITIES))
    files = archive.restore(ENTITIES, [compacted_at])
    bronze = Lakehouse.isolated(spark).bronze.create()
    loader = BronzeLoader(
        files.land(before=compacted_at), bronze, Scratch(spark).path("checkpoints")
    )
    make_options = partial(LoadOptions, arrivals=archive.files, rewritable=True)
    file_counts = dict(loader.area.arrivals().groupBy("entity").count().collect())

    def load_and_compact(entity: str) -> None:
        loader.load(
            entity,
            make_options(
                run_no=1, max_files_per_batch=max(file_counts.get(entity, 0) // 3, 1)
            ),
        )
        compact(bronze.table(entity), file_bytes)

    run_concurrently(
        spark, {entity: partial(load_and_compact, entity) for entity in ENTITIES}
    )
    files.land()
    return union_all(
        _profile_files(entity, df)
        for entity, df in loader.load_all(make_options(run_no=2)).items()
    )


def layers_withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers, withdraw files with mismatched headers, and return customer lifetime value before and after."""
    archive = Dataset(spark, data_dir).archive()
    lakehouse = Lakehouse.isolated(spark)
    landing_dir = archive.restore(ENTITIES).land().folder
    checkpoint_dir = Scratch(spark).path("checkpoints")
    gold = run_layers(
        lakehouse,
        landing_dir,
        checkpoint_dir,
        LoadOptions(arrivals=archive.files, rewritable=True),
    )
    before = stage(_get_customer_value_snapshot(gold, "before"))
    after = _get_customer_value_snapshot(
        withdraw_files(lakehouse, audit.find_header_mismatches(archive.lines())),
        "after",
    )
    snapshots = union_all([before, after])
    return snapshots.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in snapshots.columns[1:])
    )


def customer_data_erasure(
    spark: SparkSession, data_dir: str, active_since: date = date(2023, 1, 1)
) -> DataFrame:
    """Erase inactive customers' PII from all layers, and count the remaining string values per table and customer."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.isolated(spark, MERGE_LAYOUTS)
    raw_customers = lakehouse.bronze.replace("customers", dataset.raw("customers"))
    customers = lakehouse.silver.replace("customers", dataset.current("customers"))
    customer_ltv = kpis.compute_enriched_customer_value(
        dataset.sales().per_order("customer_id", "order_date"), customers
    )
    lakehouse.gold.replace_tables(
        {
            "dim_customers": star.customer_dimension(customers),
            "customer_ltv": customer_ltv,
        }
    )
    erase_customers(
        lakehouse,
        find_inactive_customers(
            raw_customers,
            dataset.current("orders", "customer_id", "order_date"),
            active_since,
        ),
    )
    return union_all(
        _count_remaining_text_values(name, table.read())
        for name, table in get_pii_tables(lakehouse).items()
    )


def _profile_files(entity: str, rows: DataFrame) -> DataFrame:
    schema_columns = list(ENTITIES[entity].columns)
    return rows.groupBy(lit(entity).alias("entity"), *LINEAGE_COLUMNS, INGESTED_AT).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*schema_columns)).alias("distinct_count"),
        F.sum(sum(isnull(name).cast("int") for name in schema_columns)).alias(
            "null_count"
        ),
    )


def _get_customer_value_snapshot(gold: dict[str, DataFrame], suffix: str) -> DataFrame:
    customer_ltv = gold["customer_ltv"].select(
        "customer_id", "purchase_count", "total_revenue", "email"
    )
    return customer_ltv.toDF(
        "customer_id", f"orders_{suffix}", f"revenue_{suffix}", f"email_{suffix}"
    )


def _count_remaining_text_values(table_name: str, rows: DataFrame) -> DataFrame:
    non_empty_counts = (
        count_if(col(name) != "") for name, dtype in rows.dtypes if dtype == "string"
    )
    revenue = (
        F.max("total_revenue")
        if "total_revenue" in rows.columns
        else lit(None).cast("double")
    )
    return rows.groupBy(lit(table_name).alias("table_name"), "customer_id").agg(
        count("*").alias("row_count"),
        sum(non_empty_counts).alias("filled_count"),
        revenue.alias("total_revenue"),
    )

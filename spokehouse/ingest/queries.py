"""Bronze jobs that process the files archived in a data folder's ``landing_lines`` table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.entities import CUSTOMERS, INGESTED_AT
from spokehouse.ingest import audit
from spokehouse.ingest.alignment import align_records_by_header
from spokehouse.ingest.inference import DEFAULT_SAMPLE_FRACTION, infer_columns
from spokehouse.ingest.load import BronzeLoader, LoadOptions, name_in_files
from spokehouse.lakehouse import Lakehouse
from spokehouse.operators.profile import profile_tables
from spokehouse.sources.archive import RestoredFiles
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.landing import LandingArea, is_initial_file
from spokehouse.storage.scratch import Scratch


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each entity folder into its own bronze table and profile the columns."""
    tables = _create_loader(
        Dataset(spark, data_dir).archive().restore().land()
    ).load_all()
    entity_dfs = {entity: df.drop(INGESTED_AT) for entity, df in tables.items()}
    renamed_dfs = {
        entity: df.toDF(*map(name_in_files, df.columns))
        for entity, df in entity_dfs.items()
    }
    return profile_tables(renamed_dfs, "entity")


def ingest_entity_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities that have files, with their backlog and partition source column."""
    return audit.summarise_backlog(Dataset(spark, data_dir).archive().lines())


def ingest_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the declared schema."""
    return audit.check_headers(Dataset(spark, data_dir).archive().lines())


def ingest_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under a new name."""
    archive = Dataset(spark, data_dir).archive()
    return audit.find_duplicate_files(archive.lines(), archive.files)


def ingest_customers_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer records by header name, so that reordered columns are mapped correctly."""
    lines = Dataset(spark, data_dir).archive(col("entity") == CUSTOMERS.name).lines()
    return Lakehouse.isolated(spark).bronze.replace(
        "aligned_customers", align_records_by_header(lines, CUSTOMERS)
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to typed tables, and quarantine and return invalid records with their failure reason."""
    return audit.quarantine_invalid_records(
        Dataset(spark, data_dir).archive().lines(), Lakehouse.isolated(spark).bronze
    )


def ingest_schema_inference(
    spark: SparkSession, data_dir: str, sample: float | None = None
) -> DataFrame:
    """Infer each entity's column names and types from its initial file, using all records by default."""
    area = Dataset(spark, data_dir).archive(is_initial_file()).restore().land()
    return infer_columns(area.opening_lines(sample=sample))


def ingest_sampled_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's schema from a deterministic 30% sample of its initial file. May miss rare type mismatches."""
    return ingest_schema_inference(spark, data_dir, DEFAULT_SAMPLE_FRACTION)


def ingest_orders_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files into a bronze table partitioned by order month, and return its records."""
    return (
        _create_loader(_restore_files(spark, data_dir, "orders").land())
        .load("orders")
        .drop(INGESTED_AT)
    )


def ingest_products_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product files into a bronze table partitioned by category, and return its records."""
    return (
        _create_loader(_restore_files(spark, data_dir, "products").land())
        .load("products")
        .drop(INGESTED_AT)
    )


def ingest_customers_new_files(
    spark: SparkSession,
    data_dir: str,
    runs_as_of: tuple[str | None, ...] = ("2024-01-01", "2024-01-01", None),
) -> DataFrame:
    """Load the customer files in incremental runs, and return each record with its source file and run number.

    Each run sees the files that landed before its cutoff in ``runs_as_of``, or all files if the cutoff is ``None``.
    """
    files = _restore_files(spark, data_dir, "customers", runs_as_of)
    loader = _create_loader(files.area)
    for run_no, as_of in enumerate(runs_as_of, start=1):
        files.land(before=as_of)
        customers_df = loader.load("customers", LoadOptions(run_no=run_no))
    return customers_df.drop(INGESTED_AT)


def ingest_order_items_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the order items load after its first batch, resume it, and return each record with its source file."""
    files = _restore_files(spark, data_dir, "order_items")
    files_per_batch = files.count // 3 + 1
    loader = _create_loader(files.land())
    loader.load(
        "order_items",
        LoadOptions(max_files_per_batch=files_per_batch, run_no=1),
        max_batches=1,
    )
    return loader.load("order_items", LoadOptions(run_no=2)).drop("run_no", INGESTED_AT)


def _restore_files(
    spark: SparkSession, data_dir: str, entity: str, times: Iterable[str | None] = ()
) -> RestoredFiles:
    return (
        Dataset(spark, data_dir)
        .archive(col("entity") == entity)
        .restore([entity], times)
    )


def _create_loader(area: LandingArea) -> BronzeLoader:
    return BronzeLoader(
        area,
        Lakehouse.isolated(area.spark).bronze,
        Scratch(area.spark).path("checkpoints"),
    )

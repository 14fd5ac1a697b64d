"""Entry points that run layer builds or full pipelines on a data directory and summarise the stored output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.entities import ENTITIES, PROCESSED_AT
from spokehouse.ingest.load import LoadOptions
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.operators.joins import union_all
from spokehouse.operators.profile import profile_tables
from spokehouse.plans.layers import KPI_KEYS, build_gold, build_silver, run_layers
from spokehouse.plans.merging import merge_layers
from spokehouse.plans.reconciliation import reconcile
from spokehouse.plans.totals import GOLD_MEASURES, compute_gold_totals
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.scratch import Scratch, stage

# File arrival cutoffs for successive runs; ``None`` includes all files.
_RUNS_AS_OF = ("2023-07-01", "2024-07-01", None)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all nine raw tables into silver tables, and profile their columns."""
    tables = build_silver(Dataset(spark, data_dir).lakehouse())
    return profile_tables(
        {name: df.drop(PROCESSED_AT) for name, df in tables.items()}, "table_name"
    )


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine gold tables from silver, and return each table's row count and control total."""
    house = Dataset(spark, data_dir).lakehouse()
    build_silver(house)
    build_gold(house)
    return compute_gold_totals(house.gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile each stored table against its sources."""
    house = Dataset(spark, data_dir).lakehouse()
    build_silver(house)
    build_gold(house)
    return reconcile(house)


def files_to_kpis_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers on the landed CSV files, and return every row of the three KPI tables."""
    (gold,) = _run_incrementally(
        Dataset(spark, data_dir), run_layers, Lakehouse.isolated(spark), [None]
    )
    return union_all(
        gold[name].select(
            lit(GOLD_MEASURES[name]).alias("kpi"),
            col(key).cast("string").alias("kpi_key"),
            col(GOLD_MEASURES[name]).alias("amount"),
        )
        for name, key in KPI_KEYS.items()
    )


def files_to_kpis_incremental_run(
    spark: SparkSession, data_dir: str, runs_as_of: tuple[str | None, ...] = _RUNS_AS_OF
) -> DataFrame:
    """Rerun the three layers as files land, and return the daily revenue after each run.

    Each run includes the files that landed before its cutoff in ``runs_as_of``, or all files for ``None``.
    """
    return _snapshot_revenue_per_run(
        _run_incrementally(
            Dataset(spark, data_dir), run_layers, Lakehouse.isolated(spark), runs_as_of
        )
    )


def files_to_kpis_merging_run(
    spark: SparkSession, data_dir: str, runs_as_of: tuple[str | None, ...] = _RUNS_AS_OF
) -> DataFrame:
    """Merge new files through the three layers as they land, and return the daily revenue after each run.

    Produces the same result as :func:`files_to_kpis_incremental_run` without rebuilding any large table.
    """
    house = Lakehouse.isolated(spark, MERGE_LAYOUTS)
    return _snapshot_revenue_per_run(
        _run_incrementally(Dataset(spark, data_dir), merge_layers, house, runs_as_of)
    )


def _run_incrementally(
    dataset: Dataset,
    job: Callable[..., dict[str, DataFrame]],
    house: Lakehouse,
    runs_as_of: Iterable[str | None],
) -> Iterator[dict[str, DataFrame]]:
    """Run ``job`` for each cutoff and yield the gold tables. All runs share directories, checkpoints and tables."""
    archive = dataset.archive()
    files = archive.restore(ENTITIES, runs_as_of)
    checkpoint_dir = Scratch(dataset.spark).path("checkpoints")
    for as_of in runs_as_of:
        yield job(
            house,
            files.land(before=as_of).folder,
            checkpoint_dir,
            LoadOptions(arrivals=archive.files),
        )


def _snapshot_revenue_per_run(runs: Iterator[dict[str, DataFrame]]) -> DataFrame:
    """Snapshot each run's daily revenue before the next run overwrites it, and union the snapshots."""
    return union_all(
        stage(gold["kpi_daily_revenue"].select(lit(run_no).alias("run_no"), "*"))
        for run_no, gold in enumerate(runs, start=1)
    )

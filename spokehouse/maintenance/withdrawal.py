"""Roll back the ingestion of files that were delivered to a lakehouse in error."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.concurrency import run_concurrently
from spokehouse.ingest.load import remove_files, table_name
from spokehouse.lakehouse import Lakehouse
from spokehouse.plans.layers import build_gold, build_silver
from spokehouse.storage.scratch import Scratch


def withdraw_files(lakehouse: Lakehouse, files: DataFrame) -> dict[str, DataFrame]:
    """Remove the records of each (``entity``, ``file_name``) from all layers, and return the gold tables by name.

    Bronze must have been loaded as rewritable. Only bronze partitions with records from those files are rewritten, then
    silver and gold are rebuilt. The checkpoints still list the files as loaded, so later loads do not re-ingest them.
    Withdrawing a file is idempotent.
    """
    bronze = lakehouse.bronze.create()
    with Scratch(bronze.spark) as scratch:
        files = scratch.stage(files.select("entity", "file_name"))
        tables = {
            entity: bronze.table(table_name(entity))
            for (entity,) in files.select("entity").distinct().collect()
        }
        removal_tasks = {
            entity: partial(remove_files, table, files.where(col("entity") == entity))
            for entity, table in tables.items()
            if table.exists()
        }
        run_concurrently(bronze.spark, removal_tasks)
    build_silver(lakehouse)
    return build_gold(lakehouse)

"""Resolve a table or directory by name and detect its format and partitioning, even if it was created externally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from spokehouse.functions.names import lowercase_columns
from spokehouse.storage import filesystem
from spokehouse.storage.partitioning import (
    by_key_hash,
    nest_partitionings,
    infer_partitioning,
)
from spokehouse.storage.targets import TRANSACTIONAL_FORMATS, Folder, Table, Target

# File formats that preserve column types and distinguish nulls from empty strings.
FILE_FORMATS = ("parquet", "orc")


class UnsupportedTargetError(ValueError):
    """Raised when a table or directory cannot be modified safely."""


def resolve_target(
    name: str, source_df: DataFrame, key: str, default_format: str = "parquet"
) -> Target:
    """Resolve ``name`` to a target for ``source_df``: a directory if it contains a slash, otherwise a catalog table.

    A new directory is hash-partitioned by ``key`` and a new table is unpartitioned. Both use ``default_format``.
    """
    spark = source_df.sparkSession
    target = (
        Folder(spark, name, by_key_hash(key)) if "/" in name else Table(spark, name)
    )
    exists = target.exists()
    target = replace(
        target, format=_detect_stored_format(target) if exists else default_format
    )
    if target.format not in (*FILE_FORMATS, *TRANSACTIONAL_FORMATS):
        raise UnsupportedTargetError(
            f"{name} has the format {target.format}, which cannot be merged into"
        )
    if target.transactional and exists:
        return replace(target, partitioning=None)
    if not exists:
        return target
    target.check_rewritable()
    # The catalog stores partition column types. A directory's could only be inferred from paths, so use the source's.
    dtypes = dict(
        lowercase_columns(
            target.scan() if isinstance(target, Table) else source_df
        ).dtypes
    )
    partitioning = nest_partitionings(
        *(
            infer_partitioning(column, dtypes.get(column.lower()))
            for column in target.partition_columns()
        )
    )
    if partitioning and not set(partitioning.sources) <= set(source_df.columns):
        raise UnsupportedTargetError(
            f"{name} is partitioned by a column that the source cannot supply"
        )
    return replace(target, partitioning=partitioning)


def _detect_stored_format(target: Table | Folder) -> str:
    if isinstance(target, Table):
        details = target.details()
        return ("bucketed " if "Num Buckets" in details else "") + details.get(
            "Provider", "view"
        ).lower()
    if filesystem.exists(target.spark, filesystem.join_path(target.path, "_delta_log")):
        return "delta"
    return (filesystem.find_any_data_file(target.spark, target.path) or "").rpartition(
        "."
    )[2] or "unknown"

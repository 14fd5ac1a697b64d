"""Overwrite data so that a failed write leaves the existing files intact.

Spark's static overwrite deletes existing data before writing. With dynamic partition overwrite, tasks write to a
staging directory and the files are swapped in only after the job succeeds. Both swap functions rely on this, so the
new data can also be derived from the data it replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokehouse.functions.literals import sql_literal
from spokehouse.session import session_setting
from spokehouse.storage import filesystem
from spokehouse.storage.scratch import Scratch

_WHOLE_FOLDER_PARTITION = "whole_folder"


def swap_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the catalog table partitions present in ``df``. Columns are matched by position."""
    with session_setting(
        df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
    ):
        df.write.insertInto(table, overwrite=True)


def swap_folder(df: DataFrame, path: str, format: str, schema_name: str = "") -> None:
    """Overwrite an unpartitioned directory by registering it as the only partition of a temporary table.

    The table is created in ``schema_name``, or the current schema by default. Files are staged next to the target
    directory so that they are on the same file system.
    """
    spark = df.sparkSession
    path = filesystem.qualify_path(spark, path)
    if filesystem.matches_any(
        spark, filesystem.join_path(filesystem.escape_glob(path), "[^_.]*", "*")
    ):
        raise ValueError(f"{path} holds further folders, whose content would be lost")
    table = f"{schema_name}.swap_{uuid.uuid4().hex}".lstrip(".")
    staging = Scratch(spark, within=path.rpartition("/")[0])
    old_file = filesystem.find_any_entry(spark, path)
    spark.sql(
        f"CREATE TABLE {table} ({df.schema.toNullable().toDDL()}, {_WHOLE_FOLDER_PARTITION} INT) USING {format}"
        f" PARTITIONED BY ({_WHOLE_FOLDER_PARTITION}) LOCATION {sql_literal(staging.path('table'))}"
    )
    try:
        spark.sql(
            f"ALTER TABLE {table} ADD PARTITION ({_WHOLE_FOLDER_PARTITION} = 0) LOCATION {sql_literal(path)}"
        )
        swap_partitions(df.withColumn(_WHOLE_FOLDER_PARTITION, lit(0)), table)
    finally:
        spark.sql(f"DROP TABLE {table}")
        staging.release()
    # An empty DataFrame writes no partition, so dynamic overwrite leaves the old files in place.
    if old_file and filesystem.exists(spark, old_file):
        write_empty_file(df, path, format)


def write_empty_file(df: DataFrame, path: str, format: str) -> None:
    """Overwrite a directory with a zero-row file that has the schema of ``df``, so that it stays readable."""
    df.limit(0).write.save(path, format, mode="overwrite")

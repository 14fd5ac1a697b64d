"""Compact the small files left by incremental loads into fewer, larger files without changing the data."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, lit, pmod, struct, xxhash64

from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Target

DEFAULT_FILE_BYTES = 128 * 2**20


def compact(target: Target, file_bytes: int = DEFAULT_FILE_BYTES) -> int:
    """Compact each partition to a target file size of ``file_bytes``, and return the number of partitions rewritten.

    Partitions already at or below their target file count are skipped. The new files are swapped in only after all are
    written, so an interrupted compaction changes nothing. Loads must not write to the table concurrently.
    """
    partitioning = target.partitioning
    spark = target.spark
    partition_key = struct(
        (partitioning.value() if partitioning else lit(0)).alias("value")
    ).alias("_partition")
    files = (
        target.scan()
        .select(partition_key, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    target_file_count = ceil(F.sum("file_size") / file_bytes).alias("_files")
    file_counts = files.groupBy("_partition").agg(
        count("*").alias("present"), target_file_count
    )
    with Scratch(spark) as scratch:
        fragmented = scratch.stage(
            file_counts.where("present > _files").drop("present")
        )
        # Safe to collect: at most one row per partition directory.
        partitions = {row["_partition"].value for row in fragmented.collect()}
        if partitions:
            existing = target.scan().where(
                partitioning.among(partitions) if partitioning else lit(True)
            )
            df = existing.select("*", partition_key, xxhash64("*").alias("_hash"))
            df = df.join(broadcast(fragmented), "_partition")
            num_tasks = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                fragmented.agg(F.sum("_files")).first()[0],
            )
            repartitioned = df.repartition(
                num_tasks, "_partition", pmod("_hash", "_files")
            )
            target.swap_in(repartitioned.drop("_partition", "_hash", "_files"))
    return len(partitions)

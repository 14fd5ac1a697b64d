"""Size a job's partitions and output files by row count.

Spark splits scans and shuffles by compressed size. Rows of ids and amounts take 10 to 30 times as much space in a sort
or hash table, so default-sized partitions hold millions of rows and spill to disk.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import session_setting

ROWS_PER_TASK = 400_000
BYTES_PER_TASK = 8 * 2**20

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily tune the session so that partition count, rather than partition size, scales with ``rows``.

    Parquet compression defaults to Zstandard unless the session sets a codec. Existing settings for more or smaller
    partitions are preserved, and this is a no-op if the rows fit in one task.
    """
    settings = {}
    if rows > ROWS_PER_TASK:
        settings = {
            name: min(_parse_byte_size(spark.conf.get(name)), BYTES_PER_TASK)
            for name in _PARTITION_SIZE_SETTINGS
        }
        settings[SHUFFLE_PARTITIONS_SETTING] = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
            math.ceil(rows / ROWS_PER_TASK),
        )
        settings[_CODEC_SETTING] = spark.conf.get(_CODEC_SETTING, "zstd")
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, str(value)))
        yield


def count_all(dfs: Iterable[DataFrame]) -> int:
    """Count the rows of all DataFrames in a single job, without reading any columns from stored tables."""
    zero_column_dfs = [df.select() for df in dfs]
    return (
        reduce(lambda acc, df: acc.union(df), zero_column_dfs).count()
        if zero_column_dfs
        else 0
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

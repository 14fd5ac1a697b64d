"""Partitioning schemes for stored tables."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from spokehouse.functions.dates import month_of, parse_date
from spokehouse.functions.literals import null_safe_isin
from spokehouse.functions.names import quoted

_SMALL_PARTITION_COUNT = 8
_IDS_PER_WRITER = 2**15
_MAX_WRITERS_PER_RANGE = 16
_WRITER = "_writer"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Defines a partition ``column`` and the ``source`` column it is computed from.

    With a ``derive`` function, the partition column is added on write and dropped on read. Each partition's rows are
    distributed over ``writers`` tasks, which preserves parallelism when a write touches few partitions.
    An ``inner`` scheme adds subpartitions, in which case a partition value is a tuple with one element per level.
    Set ``gathered`` if the rows are already clustered by partition, so they are written without another shuffle.
    """

    column: str
    source: str
    data_type: str
    derive: Callable[[Column], Column] | None = field(default=None, compare=False)
    writers: int = field(default=1, compare=False)
    inner: Partitioning | None = None
    gathered: bool = field(default=False, compare=False)

    @property
    def levels(self) -> list[Partitioning]:
        """Each partition level as a standalone scheme, outermost first."""
        return [replace(self, inner=None), *(self.inner.levels if self.inner else [])]

    @property
    def columns(self) -> list[str]:
        """The partition columns of all levels."""
        return [level.column for level in self.levels]

    @property
    def sources(self) -> list[str]:
        """The source columns that determine a row's partition."""
        return [level.source for level in self.levels]

    def value(self) -> Column:
        """Return the partition value expression. Spark stores empty strings in the null partition."""
        if self.inner:
            return struct(*(level.value().alias(level.column) for level in self.levels))
        source = col(quoted(self.source))
        value = (self.derive(source) if self.derive else source).cast(self.data_type)
        return nullif(value, lit("")) if self.data_type == "string" else value

    def spelled(self, partition: object) -> dict[str, str]:
        """Return the partition spec, mapping each column to its string value. ``None`` means null at every level."""
        values = (
            partition
            if isinstance(partition, tuple)
            else [partition] * len(self.levels)
        )
        values = (
            str(value).lower() if isinstance(value, bool) else value for value in values
        )
        return {
            name: _NULL_PARTITION if value is None else str(value)
            for name, value in zip(self.columns, values)
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to ``df``."""
        return df.withColumns({level.column: level.value() for level in self.levels})

    def arrange(self, df: DataFrame, partitions: Collection | None = None) -> DataFrame:
        """Prepare ``df`` for writing, given its output ``partitions`` if they are known.

        Rebalancing clusters rows by partition, so tasks do not each write a small file to every partition, and splits
        skewed partitions across tasks according to their size. The shuffle is not worthwhile for only a few partitions.
        """
        if self.gathered or (
            partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT
        ):
            return self.attach(df)
        writer_id = pmod(xxhash64(self.source), lit(self.writers))
        return (
            self.attach(df)
            .withColumn(_WRITER, writer_id)
            .hint("rebalance", *self.columns, _WRITER)
            .drop(_WRITER)
        )

    def hide(self, df: DataFrame) -> DataFrame:
        """Drop the derived partition columns from ``df``."""
        derived_columns = [level.column for level in self.levels if level.derive]
        return df.drop(*derived_columns) if derived_columns else df

    def among(self, values: Collection) -> Column:
        """Return a predicate that prunes a scan to the given partitions, which may include the null partition."""
        if self.inner is None:
            return null_safe_isin(self.column, values)
        levels = self.levels
        partition_literals = (
            struct(
                *(
                    lit(part).cast(level.data_type).alias(level.column)
                    for level, part in zip(levels, value)
                )
            )
            for value in values
        )
        return struct(*map(quoted, self.columns)).isin(*partition_literals)


def nest_partitionings(*levels: Partitioning) -> Partitioning | None:
    """Combine ``levels``, outermost first, into a multi-level scheme. Return ``None`` if there are none."""
    return reduce(
        lambda inner, outer: replace(outer, inner=inner), reversed(levels), None
    )


def by_value(column: str, data_type: str = "bigint") -> Partitioning:
    """Partition by the values of a low-cardinality column."""
    return Partitioning(column, column.lower(), data_type)


def by_month(source: str, column: str) -> Partitioning:
    """Partition by the calendar month of a date or timestamp."""
    return Partitioning(column, source, "date", month_of)


def by_month_of_text(source: str, column: str) -> Partitioning:
    """Partition by the calendar month of a date string. Unparseable dates share one partition."""
    return Partitioning(
        column, source, "date", lambda value: month_of(parse_date(value))
    )


def by_key_range(key: str, bits: int = 20, folders: int = 1024) -> Partitioning:
    """Assign ranges of ``2 ** bits`` consecutive IDs round-robin to a fixed number of partitions.

    Recent IDs share a few partitions, so merging recent changes rewrites little data, and the partition count never
    exceeds ``folders``. Both parameters are encoded in the column name, so reading a table with different values than
    it was written with fails instead of pruning incorrectly.
    """
    return Partitioning(
        f"{key}_range_{bits}_{folders}",
        key,
        "int",
        lambda value: pmod(
            shiftright(zeroifnull(value.try_cast("bigint")), bits), lit(folders)
        ),
        writers=min(math.ceil(2**bits / _IDS_PER_WRITER), _MAX_WRITERS_PER_RANGE),
    )


def by_key_range_for(key: str, num_ids: int) -> Partitioning:
    """Return a :func:`by_key_range` scheme sized for a table with about ``num_ids`` IDs.

    Narrower ranges reduce the data a merge rewrites, while wider ones produce larger files, so the partition count and
    range width scale together, up to 1024 partitions.
    """
    partition_bits = min(max(num_ids.bit_length() // 2 - 6, 0), 10)
    return by_key_range(
        key, bits=num_ids.bit_length() - partition_bits, folders=2**partition_bits
    )


def by_key_hash(key: str, folders: int = 64) -> Partitioning:
    """Hash keys into a fixed number of evenly sized partitions. Intended for non-integer keys."""
    return Partitioning(
        f"{key}_hash_{folders}",
        key,
        "int",
        lambda value: pmod(xxhash64(value.cast("string")), lit(folders)),
    )


def infer_partitioning(column: str, data_type: str) -> Partitioning:
    """Infer range or hash partitioning from a partition column's name, falling back to partitioning by value."""
    if range_match := re.fullmatch(r"(.+)_range_(\d+)_(\d+)", column):
        return by_key_range(range_match[1], int(range_match[2]), int(range_match[3]))
    if hash_match := re.fullmatch(r"(.+)_hash_(\d+)", column):
        return by_key_hash(hash_match[1], int(hash_match[2]))
    return by_value(column, data_type)

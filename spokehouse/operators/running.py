"""Running aggregates over groups of any size.

A window function processes each group in one task, or the whole table if it is unpartitioned. This module instead
range-partitions rows into similarly sized blocks, windows each block, and combines the result with preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from spokehouse.storage.scratch import stage

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be re-aggregated, or merged pairwise with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is zero for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null for an empty window frame."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null for an empty window frame."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Grouped rows, ordered by a sort key that must be unique within each group. See :func:`sort_into_blocks`."""

    blocks: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    descending: Collection[str]

    @property
    def rows(self) -> DataFrame:
        """The rows with any added aggregates, without the internal block column."""
        return self.blocks.drop(_BLOCK)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, blocks=self.blocks.where(condition))

    def with_preceding(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add aggregates over all preceding rows in the group, excluding the current row."""
        return self._with_running(aggregates, backwards=False)

    def with_following(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add aggregates over all following rows in the group, excluding the current row."""
        return self._with_running(aggregates, backwards=True)

    def _with_running(
        self, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> OrderedRows:
        block_keys = [_BLOCK, *self.group_by]
        frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        block_window = frame.partitionBy(*self.group_by).orderBy(
            *_sort_order([_BLOCK], (), backwards)
        )
        row_window = frame.partitionBy(*block_keys).orderBy(
            *_sort_order(self.order_by, self.descending, backwards)
        )

        block_totals = self.blocks.groupBy(*block_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        prefix_totals = block_totals.select(
            struct(*block_keys).alias("_section"),
            count("*").over(block_window).alias("_earlier_blocks"),
            *(
                agg.aggregate(name).over(block_window).alias(name)
                for name, agg in aggregates.items()
            ),
        )
        # Only one group can span a block boundary, so the broadcast has at most one row per block.
        prefix_totals = broadcast(
            prefix_totals.where(col("_earlier_blocks") > 0).drop("_earlier_blocks")
        )
        running_cols = {
            name: agg.combine(col(name), agg.aggregate(agg.value).over(row_window))
            for name, agg in aggregates.items()
        }
        blocks = self.blocks.withColumn("_section", struct(*block_keys)).join(
            prefix_totals, "_section", "left"
        )
        return replace(self, blocks=blocks.drop("_section").withColumns(running_cols))


def sort_into_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    descending: Collection[str] = (),
) -> OrderedRows:
    """Range-partition rows into blocks, and stage them so that all readers see the same sampled boundaries."""
    partitioned = df.repartitionByRange(
        *group_by, *_sort_order(order_by, descending, backwards=False)
    )
    return OrderedRows(
        stage(partitioned.withColumn(_BLOCK, spark_partition_id())),
        group_by,
        order_by,
        descending,
    )


def _sort_order(
    columns: Sequence[str], descending: Collection[str], backwards: bool
) -> list[Column]:
    return [
        desc(name) if (name in descending) != backwards else asc(name)
        for name in columns
    ]

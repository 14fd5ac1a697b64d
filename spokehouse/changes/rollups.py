"""Incrementally maintain totals per day, product or customer. Cost scales with the change rather than the history.

An intermediate table stores one partial aggregate per key and order range. A refresh recomputes the affected ranges'
partials from the sales, then the affected keys' totals from their partials. Even a customer who appears in every range
never needs a full re-aggregation of their sales.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokehouse.lakehouse import Namespace
from spokehouse.marts import kpis
from spokehouse.operators.joins import within
from spokehouse.storage.footprint import read_matching
from spokehouse.storage.partitioning import Partitioning
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table
from spokehouse.storage.upsert import replace_rows

ORDER_RANGE = "order_range"


@dataclass(frozen=True)
class Rollup:
    """The gold aggregate table ``name``, computed by ``finish`` from :func:`kpis.compute_partial_totals` by ``key``."""

    gold: Namespace
    name: str
    key: str
    ranges: Partitioning
    finish: Callable[[DataFrame], DataFrame]

    @property
    def partials(self) -> Table:
        """The table of partial aggregates, partitioned the same way as the totals table."""
        return self.gold.table(
            f"{self.name}_partials", self.gold.table(self.name).partitioning
        )

    def refresh(
        self,
        changed_sales: DataFrame,
        sales: DataFrame,
        more_keys: DataFrame | None = None,
    ) -> None:
        """Refresh the totals idempotently, removing keys with no remaining sales.

        Args:
            changed_sales: The ``order_id`` and key of every changed sale, both before and after the change.
            sales: The current sales, covering at least the changed orders' ranges.
            more_keys: Additional keys to recompute even though their sales did not change.
        """
        with Scratch(self.gold.spark) as scratch:
            affected_groups = scratch.stage(
                self._ranged(changed_sales).select(self.key, ORDER_RANGE).distinct()
            )
            new_partials = kpis.compute_partial_totals(
                within(self._ranged(sales), affected_groups), self.key, ORDER_RANGE
            )
            self._store(
                affected_groups, scratch.stage(new_partials), more_keys, scratch
            )

    def refresh_ranges(
        self,
        old_sales: DataFrame,
        new_sales: DataFrame,
        more_keys: DataFrame | None = None,
    ) -> None:
        """Like :meth:`refresh`, but for entire order ranges in which ``new_sales`` replaced ``old_sales``.

        All new sales contribute, so they are scanned once and never joined against their own keys.
        """
        group_columns = self.key, ORDER_RANGE
        with Scratch(self.gold.spark) as scratch:
            new_partials = scratch.stage(
                kpis.compute_partial_totals(self._ranged(new_sales), *group_columns)
            )
            affected_groups = (
                self._ranged(old_sales)
                .select(*group_columns)
                .union(new_partials.select(*group_columns))
            )
            self._store(
                scratch.stage(affected_groups.distinct()),
                new_partials,
                more_keys,
                scratch,
            )

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(ORDER_RANGE, self.ranges.value())

    def _store(
        self,
        affected_groups: DataFrame,
        new_partials: DataFrame,
        more_keys: DataFrame | None,
        scratch: Scratch,
    ) -> None:
        replace_rows(self.partials, affected_groups, new_partials)
        keys = affected_groups.select(self.key)
        keys = (
            keys if more_keys is None else keys.unionByName(more_keys.select(self.key))
        )
        totals = self.finish(read_matching(self.partials, keys, [self.key]))
        replace_rows(self.gold.table(self.name), keys, scratch.stage(totals))

"""Joins and unions used throughout the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, isnotnull

from spokehouse.functions.names import quoted
from spokehouse.storage.scratch import stage

# Ids are 64-bit integers, so this limit corresponds to 32 MB.
MAX_BROADCAST_IDS = 4_000_000


def _mask_partitioning(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Wrap the join keys in a no-op expression so that the planner no longer treats the rows as partitioned by them.

    Adaptive query execution (AQE) splits a skewed join key across tasks only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Grouping by the join key just before or after the
    join would otherwise leave all rows of a skewed key in one task.
    """
    return rows.withColumns(
        {key: greatest(quoted(key), quoted(key)) for key in join_keys}
    )


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` with one or a few rows per key, using a plan that tolerates key skew.

    No broadcast hint is set: Spark broadcasts the dimension if it is below the broadcast threshold, and otherwise
    shuffles both sides and splits skewed partitions. Null keys never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _mask_partitioning(
        rows.join(_mask_partitioning(dimension, join_keys), join_keys, how), join_keys
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few integer columns if it is within the limit. Triggers a count."""
    return (
        broadcast(ids) if ids.count() * len(ids.columns) <= MAX_BROADCAST_IDS else ids
    )


def filter_known_ids(rows: DataFrame, parents: DataFrame, id_col: str) -> DataFrame:
    """Return the ``rows`` whose id exists in ``parents``, which may contain duplicate ids.

    Both inputs may be scanned twice, the first time for the id column only. ``rows`` is not shuffled if either the
    parent ids or the orphan ids are few. A small set of parent ids is broadcast. Otherwise the orphan ids are staged
    instead: there are usually few of them, and Spark broadcasts them if they are below its threshold.
    """
    return make_known_id_filter(parents, id_col)(rows)


def make_known_id_filter(
    parents: DataFrame, id_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`filter_known_ids` filter that counts ``parents`` once for all batches."""
    parent_ids = parents.select(id_col)
    if parent_ids.count() <= MAX_BROADCAST_IDS:
        return lambda rows: rows.join(broadcast(parent_ids), id_col, "left_semi")

    def drop_orphans(rows: DataFrame) -> DataFrame:
        non_null_rows = rows.where(isnotnull(id_col))
        orphan_ids = stage(
            non_null_rows.select(id_col)
            .distinct()
            .join(parent_ids.distinct(), id_col, "left_anti")
        )
        return lookup(non_null_rows, orphan_ids, id_col, "left_anti")

    return drop_orphans


def _filter_by_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"groups.{name}"))
        for name in map(quoted, groups.columns)
    ]
    return rows.alias("rows").join(groups.alias("groups"), conditions, how)


def within(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows that match ``groups`` on all of its columns, using a null-safe semi join."""
    return _filter_by_groups(rows, groups, "left_semi")


def exclude_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the complement of :func:`within`, using a null-safe anti join."""
    return _filter_by_groups(rows, groups, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

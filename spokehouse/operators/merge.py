"""Storage-independent logic for versioned upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from spokehouse.functions.names import lowercase_columns, quoted
from spokehouse.operators.joins import exclude_groups
from spokehouse.operators.latest import latest_by_key

INSERT = "insert"
UPDATE = "update"
STALE = "stale"
NO_VERSION = "no_version"
SURPLUS = "surplus"


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows match target rows and how conflicts are resolved. Column names are lowercase.

    Attributes:
        keys: The columns that identify a row.
        version: A source row updates the matched target row if this column is equal or greater in the source. If it
            is null on either side, the target row is kept.
        tie_breakers: Optional columns that break ties between equal versions. A row that also ties on all of them is
            treated as a duplicate. This makes the result independent of how rows are batched.
        identity: Target-managed columns that a merge neither updates nor inserts from the source. Only the initial
            load that creates the target writes the source unchanged.
        null_keys_match: Whether to compare keys with null-safe equality. By default, as in SQL, nulls never match.
    """

    keys: Sequence[str]
    version: str = "process_timestamp"
    tie_breakers: Sequence[str] = ()
    identity: Sequence[str] = ()
    null_keys_match: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("a merge needs a list of one or more key columns")
        if set(self.identity) & {*self.keys, *self.ordering}:
            raise ValueError(
                "key and version columns come from the source, so they cannot be identity columns"
            )

    @property
    def ordering(self) -> list[str]:
        """The columns that determine the latest row for a key."""
        return [self.version, *self.tie_breakers]

    @property
    def matches(self) -> str:
        """The SQL join condition between ``source`` and ``target``."""
        operator = "<=>" if self.null_keys_match else "="
        return " AND ".join(
            f"source.{key} {operator} target.{key}" for key in map(quoted, self.keys)
        )

    @property
    def supersedes(self) -> str:
        """The SQL condition under which a ``source`` row updates the matched ``target`` row."""
        version_condition = (
            f"source.{quoted(self.version)} >= target.{quoted(self.version)}"
        )
        if not self.tie_breakers:
            return version_condition
        order_cols = [quoted(name) for name in self.ordering]
        source, target = (
            ", ".join(f"{side}.{name}" for name in order_cols)
            for side in ("source", "target")
        )
        return f"{version_condition} AND struct({source}) > struct({target})"

    def assigned(self, source: DataFrame, target: DataFrame) -> list[str]:
        """Return the columns whose values come from the source."""
        assigned_cols = [name for name in source.columns if name not in self.identity]
        missing_cols = [
            name for name in assigned_cols if name not in map(str.lower, target.columns)
        ]
        if missing_cols:
            raise ValueError(f"the target has no column {', '.join(missing_cols)}")
        return assigned_cols


def get_latest_changes(source: DataFrame, rule: MergeRule) -> DataFrame:
    """Prepare the source for a merge by lowercasing its column names and keeping the latest row per key."""
    return latest_by_key(lowercase_columns(source), rule.keys, rule.ordering)


def plan_changes(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Compute the changes that a merge would make. ``source`` must have one row per key.

    Returns one row per source row: its ``outcome``, the matched target row as the struct ``before`` (null if
    unmatched), and the row that an insert or update would write as the struct ``after``. Columns that the source does
    not supply keep the target's value, and are null in inserted rows.
    """
    assigned_cols = rule.assigned(source, target)
    joined = source.alias("source").join(
        target.withColumn("_matched", lit(True)).alias("target"),
        expr(rule.matches),
        "left",
    )
    version_col = quoted(rule.version)
    outcome = (
        when(isnull("_matched"), INSERT)
        .when(
            isnull(f"source.{version_col}") | isnull(f"target.{version_col}"),
            NO_VERSION,
        )
        .when(expr(rule.supersedes), UPDATE)
        .otherwise(STALE)
    )
    before = struct(*(f"target.{quoted(name)}" for name in target.columns))
    side_by_col = {
        name: "source" if name.lower() in assigned_cols else "target"
        for name in target.columns
    }
    after = struct(*(f"{side}.{quoted(name)}" for name, side in side_by_col.items()))
    return joined.select(
        outcome.alias("outcome"),
        when(col("_matched"), before).alias("before"),
        after.cast(target.schema.toNullable()).alias("after"),
    )


def is_effective_change() -> Column:
    """Return a predicate that is true for planned inserts and updates."""
    return col("outcome").isin(INSERT, UPDATE)


def get_effective_changes(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    keep: Sequence[str] = (),
    include_noops: bool = False,
) -> DataFrame:
    """Return the inserts and updates from :func:`plan_changes`, pruning ``before`` to keys, version and ``keep``.

    No-op updates are excluded unless ``include_noops`` is set, so that replayed rows do not trigger a rewrite.

    If ``keep`` includes non-key columns, a row can move between partitions, and an interrupted merge may have left it
    in both. The latest target row for the key then takes precedence, and the duplicates are removed as ``SURPLUS``.
    """
    changes = plan_changes(target, source, rule)
    predicate = (
        is_effective_change()
        if include_noops
        else is_effective_change() & ~col("before").eqNullSafe(col("after"))
    )
    outcome, after = col("outcome"), col("after")
    if set(keep) - set(rule.keys):
        window = Window.partitionBy(*(f"after.{quoted(key)}" for key in rule.keys))
        rank_window = window.orderBy(
            *(desc(f"before.{quoted(name)}") for name in [*rule.ordering, *keep])
        )
        changes = changes.withColumns(
            {"copies": count("*").over(window), "rank": row_number().over(rank_window)}
        )
        predicate |= col("copies") > 1
        outcome = (
            when(col("rank") > 1, SURPLUS)
            .when(is_effective_change(), outcome)
            .otherwise(UPDATE)
        )
        after = when(is_effective_change(), after).otherwise(col("before"))
    before = struct(
        *(
            f"before.{quoted(name)}"
            for name in dict.fromkeys([*rule.keys, rule.version, *keep])
        )
    )
    return changes.where(predicate).select(
        outcome.alias("outcome"), before.alias("before"), after.alias("after")
    )


def get_superseded_rows(changes: DataFrame) -> DataFrame:
    """Return the target rows that the changes replace."""
    return changes.where(col("outcome").isin(UPDATE, SURPLUS)).select("before.*")


def get_replacement_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that the changes write, one per key."""
    return changes.where(is_effective_change()).select("after.*")


def merge(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return ``target`` with ``source`` upserted: matched rows are updated, new rows inserted and none deleted."""
    changes = get_effective_changes(target, get_latest_changes(source, rule), rule)
    return exclude_groups(target, get_superseded_rows(changes)).unionByName(
        get_replacement_rows(changes)
    )

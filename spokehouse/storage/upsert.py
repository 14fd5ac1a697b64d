"""Upsert and replace rows in place, reading and writing only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.functions.names import lowercase_columns, quoted
from spokehouse.operators.joins import exclude_groups
from spokehouse.operators.merge import (
    MergeRule,
    get_effective_changes,
    get_latest_changes,
    get_replacement_rows,
    get_superseded_rows,
)
from spokehouse.storage.discovery import resolve_target
from spokehouse.storage.footprint import ScanScope
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Target


def upsert(source: DataFrame, target: Target | str, rule: MergeRule) -> DataFrame:
    """Merge ``source`` into a table or directory, creating it if needed, and return the target's contents.

    Source column names are lowercased and the source is deduplicated to the latest row per key. Matched rows are
    updated unless the source row is older, unmatched rows are inserted, and nothing is deleted. The upsert is
    idempotent: a rerun writes nothing, except that rows with a null key are reinserted unless the rule matches nulls.

    The target may be a table name or a path (any string containing a slash), in which case its existing format and
    partitioning are preserved. Retrying a failed upsert gives the same result as an uninterrupted run. Source keys are
    read in a separate pass before the rows, so stage any source that may change between reads.
    """
    if isinstance(target, str):
        target = resolve_target(target, lowercase_columns(source), rule.keys[0])
    if not target.exists():
        target.create(get_latest_changes(source, rule))
    elif target.transactional:
        source = get_latest_changes(source, rule)
        merge_df = target.partitioning.attach(source) if target.partitioning else source
        merge_df.sparkSession.sql(
            build_merge_statement(source, target, rule), source=merge_df
        )
    else:
        with Scratch(target.spark) as scratch:
            apply_changes(stage_changes(source, target, rule, scratch), target)
    return target.read()


def stage_changes(
    source: DataFrame,
    target: Target,
    rule: MergeRule,
    scratch: Scratch,
    with_repeats: bool = False,
) -> DataFrame:
    """Stage and return the inserts and updates needed to merge ``source`` into ``target``.

    Set ``with_repeats`` to include no-op updates. The result is materialized, so it stays valid after the target
    changes and can serve as a change log. It retains the key, version and partition source columns of each superseded
    row so that the row can be located later.
    """
    keys_df = lowercase_columns(source).select(*map(quoted, rule.keys))
    candidates = ScanScope.measure(keys_df, target).covered(target)
    partition_sources = target.partitioning.sources if target.partitioning else []
    return scratch.stage(
        get_effective_changes(
            candidates,
            get_latest_changes(source, rule),
            rule,
            partition_sources,
            with_repeats,
        )
    )


def apply_changes(changes: DataFrame, target: Target) -> None:
    """Write the result of :func:`stage_changes` to the target."""
    replace_rows(target, get_superseded_rows(changes), get_replacement_rows(changes))


def replace_rows(target: Target, delete_df: DataFrame, insert_df: DataFrame) -> None:
    """Delete target rows that match ``delete_df`` on all of its columns, and insert ``insert_df``.

    Only partitions with deletes or inserts are rewritten, so ``delete_df`` must include the partition source columns.
    Both DataFrames are evaluated more than once; stage them if they are expensive. The target is created if needed.
    """
    if not target.exists():
        target.create(insert_df)
        return
    delete_partitions, insert_partitions = target.partitions_of(delete_df, insert_df)
    if not delete_partitions:
        if insert_partitions:
            target.append(insert_df, insert_partitions)
        return
    to_overwrite = insert_partitions
    to_truncate = set()
    if target.partitioning and (
        delete_only_partitions := delete_partitions - insert_partitions
    ):
        existing_df = target.read(delete_only_partitions)
        existing_partitions, retained_partitions = target.partitions_of(
            existing_df, exclude_groups(existing_df, delete_df)
        )
        to_overwrite = insert_partitions | retained_partitions
        to_truncate = existing_partitions - retained_partitions
    target.rewrite(
        exclude_groups(target.read(to_overwrite), delete_df).unionByName(insert_df),
        to_overwrite,
        to_truncate,
    )


def build_merge_statement(source: DataFrame, target: Target, rule: MergeRule) -> str:
    """Build the MERGE statement for transactional formats, with a ``{source}`` placeholder for the source DataFrame."""
    assigned_columns = rule.assigned(source, target.read())
    if target.partitioning:
        assigned_columns += target.partitioning.columns
    values = {quoted(name): f"source.{quoted(name)}" for name in assigned_columns}
    updates = ", ".join(
        f"{name} = {value}"
        for name, value in values.items()
        if name not in map(quoted, rule.keys)
    )
    when_matched = (
        f"WHEN MATCHED AND {rule.supersedes} THEN UPDATE SET {updates} "
        if updates
        else ""
    )
    return (
        f"MERGE INTO {target.identifier} AS target USING {{source}} AS source ON {rule.matches} {when_matched}"
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(values)}) VALUES ({', '.join(values.values())})"
    )

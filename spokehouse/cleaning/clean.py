"""Deduplicate and clean an entity's raw records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.entities import INGESTED_AT, PROCESSED_AT, Entity
from spokehouse.functions.dates import run_timestamp
from spokehouse.functions.names import lowercase_columns
from spokehouse.operators.latest import (
    get_required_dedup_columns,
    latest_by_key,
    get_precedence_columns,
)
from spokehouse.operators.merge import MergeRule


def deduplicate_raw(
    raw_df: DataFrame, entity: Entity, version_columns: Sequence[str] = (INGESTED_AT,)
) -> DataFrame:
    """Return the latest raw record per business key, using the key and version columns present in the source."""
    return latest_by_key(
        raw_df,
        entity.keys_in(raw_df.columns),
        [name for name in version_columns if name in raw_df.columns],
    )


def clean_latest_records(
    raw_df: DataFrame, entity: Entity, version_columns: Sequence[str] = (INGESTED_AT,)
) -> DataFrame:
    """Lowercase the column names, keep the latest record per business key and apply the entity's cleaning rules.

    The rules run after deduplication, so ties are broken on raw values. If the source has no key columns, only rows
    that are exact duplicates after cleaning are dropped.
    """
    raw_df = lowercase_columns(raw_df)
    if not entity.keys_in(raw_df.columns):
        return apply_rules(raw_df, entity).distinct()
    return apply_rules(deduplicate_raw(raw_df, entity, version_columns), entity)


def select_latest_columns(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Select the business key and raw ``columns`` from :func:`clean_latest_records`, pruning unneeded columns first."""
    raw_df = lowercase_columns(raw_df)
    keys = entity.keys_in(raw_df.columns)
    pruned_df = raw_df.select(
        *get_required_dedup_columns(raw_df.columns, keys, [INGESTED_AT], columns)
    )
    return clean_latest_records(pruned_df, entity).select(
        *dict.fromkeys([*keys, *columns])
    )


def clean(
    raw_df: DataFrame,
    entity: Entity,
    version_columns: Sequence[str] = (INGESTED_AT,),
    processed_at: datetime | None = None,
) -> DataFrame:
    """Build an entity's silver rows by adding ``process_timestamp`` to :func:`clean_latest_records`."""
    return clean_latest_records(raw_df, entity, version_columns).withColumn(
        PROCESSED_AT, run_timestamp(processed_at)
    )


def clean_incremental_batch(
    raw_df: DataFrame, entity: Entity
) -> tuple[DataFrame, MergeRule]:
    """Clean a batch of new raw records for an upsert and return it with its merge rule.

    Merging batches with this rule, in any order, gives the same rows as running :func:`clean` on all of them at once.
    To guarantee this, values overwritten by the cleaning rules are preserved in ``raw_`` columns, since they may be
    needed to break ties with a later batch.
    """
    raw_df = lowercase_columns(raw_df)
    keys = entity.keys_in(raw_df.columns)
    raw_names = {
        name: raw_name
        for name, raw_name in get_raw_column_mapping(entity).items()
        if name in raw_df.columns
    }
    version, *tie_breakers = (
        raw_names.get(name, name)
        for name in get_precedence_columns(raw_df.columns, keys, [INGESTED_AT])
    )
    cleaned_df = apply_rules(
        raw_df.withColumns(
            {raw_name: col(name) for name, raw_name in raw_names.items()}
        ),
        entity,
    )
    return cleaned_df.withColumn(PROCESSED_AT, run_timestamp()), MergeRule(
        keys, version, tie_breakers, null_keys_match=True
    )


def get_raw_column_mapping(entity: Entity) -> dict[str, str]:
    """Map each column rewritten by the entity's rules to the column that preserves its raw value in a merge target."""
    return {name: f"raw_{name}" for name in entity.rewritten}


def apply_rules(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's row-level rules, without deduplicating."""
    for rule in entity.rules:
        df = rule(df)
    return df

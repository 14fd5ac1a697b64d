"""Deterministic deduplication by business key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from spokehouse.functions.names import quoted

_RANK = "_rank"


def get_precedence_columns(
    columns: Sequence[str], keys: Sequence[str], version_cols: Sequence[str]
) -> list[str]:
    """Return the columns that rank rows within a key: version columns, then other non-key columns in schema order."""
    return [
        *version_cols,
        *(name for name in columns if name not in keys and name not in version_cols),
    ]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest version.

    Ties are broken by the remaining columns in descending order (null lowest, NaN highest), so the result does not
    depend on input order or task retries. Null keys are grouped together. With no keys, only exact duplicates are
    removed.

    Spark applies the rank limit within each task before the shuffle, so each task shuffles at most one row per key,
    however many versions it has.
    """
    order_cols = get_precedence_columns(df.columns, keys, version_cols)
    if not keys or not order_cols:
        return df.distinct()
    window = Window.partitionBy(*map(quoted, keys)).orderBy(
        *(desc(quoted(name)) for name in order_cols)
    )
    return (
        df.withColumn(_RANK, row_number().over(window))
        .where(col(_RANK) == 1)
        .drop(_RANK)
    )


def get_required_dedup_columns(
    columns: Sequence[str],
    keys: Sequence[str],
    version_cols: Sequence[str],
    output_cols: Collection[str],
) -> list[str]:
    """Return the columns that :func:`latest_by_key` needs to produce correct values for ``output_cols``.

    Columns with lower precedence than all output columns only break ties between rows with identical output, so they
    can be pruned.
    """
    order_cols = get_precedence_columns(columns, keys, version_cols)
    last_index = max(
        (order_cols.index(name) for name in output_cols if name not in keys), default=-1
    )
    return [*keys, *order_cols[: last_index + 1]]

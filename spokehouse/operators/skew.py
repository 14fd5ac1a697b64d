"""Handle data skew by processing hot keys separately from the rest.

Repartitioning child rows by their parent key lets deduplication, aggregation and the parent join share a single
shuffle. This is only safe for keys that fit in one task, so hot keys are split off and stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from spokehouse.functions.literals import null_safe_isin

MAX_HOT_KEYS = 10_000

# At this sampling rate, the hit threshold corresponds to roughly 5,000 rows per key.
_SAMPLE_FRACTION = 0.002
_MIN_SAMPLE_HITS = 10
_SAMPLE_SEED = 1


def hot_keys(df: DataFrame, key: str) -> list:
    """Sample the ``key`` column and return its high-frequency values, which may include null.

    Hot keys only affect the query plan, never the result. Any other key is treated as unskewed: it has either few
    rows, or less than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    key_counts = (
        df.select(key).sample(_SAMPLE_FRACTION, _SAMPLE_SEED).groupBy(key).count()
    )
    top_keys = (
        key_counts.where(col("count") >= _MIN_SAMPLE_HITS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def apply_by_parent_key(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    skewed_keys: Collection,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform(children, parents)``, which must process each value of ``key`` independently.

    Child rows with unskewed keys are shuffled by ``key`` once, and any grouping, sort or join on it in ``transform``
    reuses that partitioning. Child rows with ``skewed_keys`` are not repartitioned. Their parent rows are broadcast:
    ``parents`` has one row per key, so there are at most ``len(skewed_keys)`` of them.
    """
    if not skewed_keys:
        return transform(children.repartition(key), parents.hint("merge"))
    is_skewed = null_safe_isin(key, skewed_keys)
    unskewed = apply_by_parent_key(
        children.where(~is_skewed), parents.where(~is_skewed), key, (), transform
    )
    return unskewed.unionByName(
        transform(children.where(is_skewed), broadcast(parents.where(is_skewed)))
    )

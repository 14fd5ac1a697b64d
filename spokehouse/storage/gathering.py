"""Reuse a deduplication or join shuffle to cluster rows by output partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spokehouse.functions.literals import null_safe_isin
from spokehouse.session import session_setting
from spokehouse.sizing import SHUFFLE_PARTITIONS_SETTING
from spokehouse.storage.partitioning import Partitioning

_BUCKET = "_share"


@dataclass(frozen=True)
class PartitionBucketer:
    """Hashes rows into buckets within each of ``folders`` output partitions. Rows with the same key share a bucket.

    The key is the source column of ``layout``. Rows with ``hot`` keys bypass bucketing to avoid skew.
    """

    layout: Partitioning
    folders: int
    hot: Collection = ()

    def apply(self, transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Apply ``transform(extra_keys, *dfs)``, which must add ``extra_keys`` to all its grouping and join keys."""
        shuffle_partitions = int(
            dfs[0].sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        buckets_per_partition = max(
            self.layout.writers, math.ceil(shuffle_partitions / self.folders)
        )
        # Cast to string so that equal IDs hash to the same bucket even if their integer types differ.
        key = col(self.layout.source).cast("string")
        bucket = xxhash64(
            self.layout.value(), pmod(xxhash64(key), lit(buckets_per_partition))
        )
        is_hot = null_safe_isin(self.layout.source, self.hot)
        bucketed_dfs = (
            df.where(~is_hot).withColumn(_BUCKET, bucket).repartition(_BUCKET)
            for df in dfs
        )
        non_hot_df = transform([_BUCKET], *bucketed_dfs).drop(_BUCKET)
        return (
            non_hot_df.unionByName(transform([], *(df.where(is_hot) for df in dfs)))
            if self.hot
            else non_hot_df
        )


def colocated_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark join co-partitioned DataFrames without reshuffling on the full set of join keys."""
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )

"""Find the subset of a table affected by a batch of keys, without shuffling the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, lit, octet_length

from spokehouse.functions.names import quoted
from spokehouse.operators.joins import exclude_groups, within
from spokehouse.storage.targets import Target

# Keys are broadcast only if their count and the total size of their string and binary values are within these limits.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 16 * 2**20

# Above this key count, a broadcast is only worthwhile if it avoids shuffling several target rows per key.
_SMALL_KEY_COUNT = 50_000
_MIN_ROWS_PER_KEY = 4


@dataclass(frozen=True)
class ScanScope:
    """A subset of a target that is cheap to select and contains every row matching ``keys``.

    For a small key set, this is exactly the matching rows. For a large one, it is every row in the affected partitions.
    A scope can be reused for any target with the same partitioning as the one it was computed for.

    Attributes:
        keys: A DataFrame of the key columns, which may contain duplicates.
        count: The number of rows in ``keys``.
        partitions: The affected partitions, or ``None`` if they cannot be derived from the keys.
        is_small: Whether the key set is small enough to broadcast.
    """

    keys: DataFrame
    count: int
    partitions: set | None
    is_small: bool

    @classmethod
    def measure(cls, keys_df: DataFrame, target: Target) -> ScanScope:
        """Count the keys and find their partitions in one pass. Collects at most one row per partition."""
        prunable = target.is_placed_by(keys_df.columns)
        partition = target.partitioning.value() if prunable else lit(None)
        key_text = concat_ws(
            "",
            *(
                quoted(name)
                for name, dtype in keys_df.dtypes
                if dtype in ("string", "binary")
            ),
        )
        stats_df = keys_df.groupBy(partition.alias("partition")).agg(
            F.count("*").alias("keys"),
            F.sum(octet_length(key_text)).alias("text_bytes"),
        )
        stats = stats_df.collect()
        count = sum(row["keys"] for row in stats)
        partitions = {row.partition for row in stats} if prunable else None
        is_small = (
            count <= MAX_BROADCAST_KEYS
            and sum(row.text_bytes for row in stats) <= MAX_BROADCAST_TEXT_BYTES
        )
        if is_small and count > _SMALL_KEY_COUNT:
            is_small = (
                target.exists()
                and target.read(partitions).count() >= _MIN_ROWS_PER_KEY * count
            )
        return cls(keys_df, count, partitions, is_small)

    def covered(self, target: Target) -> DataFrame:
        """Read the target rows in this scope."""
        target_df = target.read(self.partitions)
        return within(target_df, broadcast(self.keys)) if self.is_small else target_df

    def overwrite(self, target: Target, new_df: DataFrame) -> None:
        """Replace the :meth:`covered` rows with ``new_df``, which must not leave any populated partition empty."""
        if not target.exists():
            target.append(new_df, self.partitions)
        elif self.count:
            if self.is_small:
                new_df = exclude_groups(
                    target.read(self.partitions), broadcast(self.keys)
                ).unionByName(new_df)
            target.rewrite(new_df, self.partitions)


def read_matching(target: Target, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Read the target rows whose key appears in the staged ``lookup_df``, pruning partitions where possible."""
    target_df = (
        target.read(*target.partitions_of(lookup_df))
        if target.is_placed_by(keys)
        else target.read()
    )
    return within(target_df, lookup_df.select(*map(quoted, keys)))

"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Generating a basket's pairs is quadratic in its size. Large baskets are therefore split into blocks of items, and each
pair of blocks (a *tile*) is processed independently. A large basket also skips the items it *owns*, meaning those for
which it is the largest containing basket. Of all baskets that contain a pair, only the largest can own one of its
items, so the others still generate every repeated pair, and one lookup determines whether to add the owner to the
count. No basket is truncated or dropped, and the work never exceeds that of generating all pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import stage

BLOCK_ITEMS = 256

_PAIR_COLUMNS = ["first", "second"]


def basket_size_histogram(basket_items: DataFrame) -> dict[int, int]:
    """Return the number of baskets of each size. For n input rows, there are fewer than sqrt(2n) distinct sizes."""
    return dict(_basket_sizes(basket_items).groupBy("size").count().collect())


def estimate_pair_count(
    histogram: Mapping[int, int], block_size: int = BLOCK_ITEMS
) -> int:
    """Estimate the number of generated pairs from a :func:`basket_size_histogram`, for choosing the task count.

    The estimate is exact for small baskets. For large baskets the count depends on their overlap, so each item is
    assumed to pair within one block.
    """
    return sum(
        num_baskets * size * (min(size, block_size) - 1) // 2
        for size, num_baskets in histogram.items()
    )


def find_repeated_pairs(
    basket_items: DataFrame,
    block_size: int = BLOCK_ITEMS,
    histogram: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the item pairs (``first`` < ``second``) found in multiple baskets, with their count in ``baskets``.

    The input must be distinct, staged rows of ``basket`` and ``item``. Pass ``histogram`` to reuse an existing
    :func:`basket_size_histogram`.
    """
    if max(histogram or basket_size_histogram(basket_items), default=0) <= block_size:
        return _counted(_pairs_by_basket(basket_items)).where(col("baskets") > 1)

    large_baskets = _basket_sizes(basket_items).where(col("size") > block_size)
    large_basket_items = stage(lookup(basket_items, large_baskets, "basket", "inner"))
    small_basket_items = lookup(
        basket_items,
        large_basket_items.select("basket").distinct(),
        "basket",
        "left_anti",
    )
    owners = large_basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("owner")
    )
    non_owned_items = lookup(large_basket_items, owners, "item", "inner").where(
        col("basket") != col("owner.basket")
    )
    pairs = _counted(
        _pairs_by_basket(small_basket_items).union(
            _pairs_by_blocks(non_owned_items, block_size)
        )
    )

    for item_col in _PAIR_COLUMNS:
        pairs = lookup(pairs, owners.toDF(item_col, f"{item_col}_owner"), item_col)
    # Check only the smaller owner: if the larger one contained the other item, it would own that item too.
    first_owner_key = struct(col("first_owner.basket"), col("second").alias("item"))
    second_owner_key = struct(col("second_owner.basket"), col("first").alias("item"))
    first_is_smaller = col("first_owner") <= col("second_owner")
    join_key = when(first_is_smaller, first_owner_key).when(
        ~first_is_smaller, second_owner_key
    )
    memberships = large_basket_items.select(
        struct("basket", "item").alias("question"), lit(1).alias("owners")
    )
    pairs = lookup(
        pairs.select(*_PAIR_COLUMNS, "baskets", join_key.alias("question")),
        memberships,
        "question",
    )
    basket_count = col("baskets") + zeroifnull("owners")
    return pairs.select(*_PAIR_COLUMNS, basket_count.alias("baskets")).where(
        col("baskets") > 1
    )


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _pairs_by_basket(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("position", "first"))
    return exploded.select(
        "first",
        explode(F.slice("items", col("position") + 2, F.size("items"))).alias("second"),
    )


def _pairs_by_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate the item pairs of large baskets tile by tile.

    Tiles are small but explode into many rows, so the partition count is fixed to stop Spark from coalescing them.
    """
    num_blocks = ceil(col("size") / block_size)
    blocks = basket_items.groupBy(
        "basket",
        num_blocks.alias("count"),
        pmod(xxhash64("item"), num_blocks).alias("block"),
    )
    blocks = blocks.agg(collect_list("item").alias("items"))
    replicated = blocks.withColumn("other", explode(sequence(lit(0), col("count") - 1)))
    replicated = replicated.select(
        "basket", "items", sort_array(array("block", "other")).alias("tile")
    )
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = replicated.repartition(num_partitions, "basket", "tile").groupBy(
        "basket", "tile"
    )
    tiles = tiles.agg(collect_list("items").alias("sides")).where(
        F.size("sides") == F.size(array_distinct("tile"))
    )
    exploded = tiles.select("sides", explode(element_at("sides", 1)).alias("left"))
    pairs = exploded.select(
        "left",
        F.size("sides").alias("blocks"),
        explode(element_at("sides", -1)).alias("right"),
    )
    pairs = pairs.where((col("blocks") == 2) | (col("left") < col("right")))
    return pairs.select(
        least("left", "right").alias("first"), greatest("left", "right").alias("second")
    )

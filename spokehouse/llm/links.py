"""Shared similarity join helpers: tiling large groups, counting links without storing them, and connected components.

Rows with the same ``digest`` are exact duplicates. They are compared as a single member, whose ``node`` is their
minimum id and whose ``copies`` is their row count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup

LINK_COUNTS_SCHEMA = "digest binary, node long, neighbour long, n_links long"


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition a group into ``blocks`` and replicate each member to every ``tile`` (block pair) with its block.

    Each pair of members is compared in exactly one tile: a tile compares its two blocks with each other, or a single
    block with itself if they are the same. A null ``blocks`` is treated as 1.
    """
    n_blocks = coalesce("blocks", lit(1)).cast("long")
    assigned = members.withColumn("block", pmod(xxhash64("digest"), n_blocks))
    assigned = assigned.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile = least("block", "other") * n_blocks + greatest("block", "other")
    side = when(col("block") != col("other"), col("block"))
    return assigned.withColumns({"tile": tile, "side": side}).drop(
        "blocks", "block", "other"
    )


class LinkCounter:
    """Counts links among one task's members and tracks their components with union-find, in O(members) space."""

    def __init__(self, members: pa.Table):
        self._members = members
        self._copies = members["copies"].to_numpy()
        self._links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of rows. Each link must be added once, in either direction."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def rows(self) -> pa.Table:
        """Return each linked member's link count and the minimum node in its task-local component."""
        nodes = self._members["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self._roots, nodes)
        columns = {
            "digest": self._members["digest"],
            "node": nodes,
            "neighbour": min_nodes[self._roots],
        }
        return pa.table({**columns, "n_links": self._links}).filter(self._links > 0)


def with_components(df: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows of ``id`` and ``digest``. Rows with a null digest have no links."""
    by_digest = df.where(isnotnull("digest")).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("id").alias("neighbour"), (count("*") - 1).alias("n_links")
    ).where("n_links > 0")
    duplicate_edges = lookup(df, duplicates, "digest", "inner").select(
        col("id").alias("node"), "neighbour"
    )
    components = connected_components(
        duplicate_edges.unionByName(link_counts.select("node", "neighbour"))
    )
    all_counts = duplicates.select("digest", "n_links").unionByName(
        link_counts.select("digest", "n_links")
    )
    df = lookup(
        df,
        all_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
        "digest",
    )
    df = lookup(df, components.withColumnRenamed("node", "id"), "id")
    result_columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component", "id"),
    }
    return df.withColumns(result_columns).drop("component", "digest")

"""An exact set similarity join under the Jaccard distance, using Voronoi partitioning.

Pivots partition a region into Voronoi cells. If two sets within ``radius`` of each other lie in different cells, then
by the triangle inequality each is at most ``2 * radius`` further from the other's pivot than from its own. Sets in that
window are replicated to the neighbouring cell and flagged ``guest``, and each cell is then joined recursively as a new
region (Jacox and Samet, "Metric Space Similarity Joins", 2008). Spark partitions a region while it is too large for one
task, and the recursion then continues within the task.

Each pair must be evaluated in exactly one region. To avoid duplicates, members carry ``marks``: two members that share
a mark are skipped because they are compared elsewhere. For example, all replicas in a cell share a mark.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, replicate_to_tiles
from spokehouse.llm.words import lengths_to_offsets, ranges
from spokehouse.operators.joins import lookup, union_all
from spokehouse.storage.scratch import Scratch

NUM_PIVOTS = 16
# A region within both limits is joined in a single task.
TASK_MEMBERS = 1024
ITEMS_PER_TASK = 1_000_000
# A region is split into cells only if that leaves at most this fraction of its pairwise comparisons.
MAX_SPLIT_COST_RATIO = 0.75
# Widens windows to absorb floating-point error. The similarity threshold itself is checked in integer arithmetic.
_TOLERANCE = 1e-9


def join_regions(
    members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Count the links (pairs with a Jaccard similarity of at least ``threshold``) within each region.

    ``members`` has the columns ``region``, ``digest``, ``node``, ``copies``, ``items`` (a non-empty set), ``size``
    (the number of items) and ``marks``. It is read several times, so it should be materialized.
    """
    window = 2 * float(1 - threshold) + _TOLERANCE
    leaf_regions = []
    for level in itertools.count():
        load = greatest(count("*") / TASK_MEMBERS, F.sum("size") / ITEMS_PER_TASK)
        sizes = members.groupBy("region").agg(
            ceil(load).alias("blocks"), count("*").alias("population")
        )
        oversized = scratch.stage(
            sizes.where("blocks > 1 AND population > 1")
            .drop("population")
            .hint("rebalance")
        )
        members = lookup(members, oversized, "region")
        if oversized.isEmpty():
            break
        cells = scratch.stage(
            _assign_cells(members.where(isnotnull("blocks")), window, level)
        )
        splittable = scratch.stage(_find_splittable_regions(cells).hint("rebalance"))
        if splittable.isEmpty():
            break
        leaf_regions.append(lookup(members, splittable, "region", "left_anti"))
        members = scratch.stage(
            _moved_into(
                members.drop("blocks"), lookup(cells, splittable, "region", "left_semi")
            )
        )
    # Regions that are still oversized hold sets too similar to separate by pivots, so distribute them across tiles.
    tiles = replicate_to_tiles(union_all([*leaf_regions, members]))
    tiles = tiles.withColumn(
        "marks",
        _append_mark_if(isnotnull("side"), xxhash64(lit("side"), "region", "side")),
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_in_task(tile.sort_by("digest"), threshold)

    return tiles.groupBy("region", "tile").applyInArrow(join_tile, LINK_COUNTS_SCHEMA)


def _append_mark_if(condition: Column, mark: Column) -> Column:
    return when(condition, array_append("marks", mark)).otherwise(col("marks"))


def _assign_cells(members: DataFrame, window: float, level: int) -> DataFrame:
    """Assign each member to its nearest pivot's ``cell``, and as a ``guest`` to lower-numbered cells in the window."""
    sample_hash = xxhash64("digest", lit(level))
    pivots = members.groupBy("region", pmod(sample_hash, lit(NUM_PIVOTS)).alias("cell"))
    pivots = pivots.agg(min_by("items", struct(sample_hash, "digest")).alias("pivot"))
    overlap = size(array_intersect("items", "pivot"))
    distance = (1 - overlap / (col("size") + size("pivot") - overlap)).alias("distance")
    distances = lookup(members, pivots, "region", "inner").select(
        "region", "digest", "cell", distance
    )
    distances = distances.groupBy("region", "digest").agg(
        collect_list(struct("distance", "cell")).alias("pivots")
    )
    assignments = distances.select(
        "region", "digest", array_min("pivots").alias("home"), inline("pivots")
    )
    assignments = assignments.where("cell <= home.cell").where(
        col("distance") <= col("home.distance") + window
    )
    return assignments.select(
        "region", "digest", "cell", (col("cell") != col("home.cell")).alias("guest")
    )


def _find_splittable_regions(cells: DataFrame) -> DataFrame:
    counts = cells.groupBy("region", "cell").agg(
        count_if(~col("guest")).alias("own"), count("*").alias("all")
    )
    split_cost = F.sum(F.pow("all", 2))
    unsplit_cost = F.pow(F.sum("own"), 2)
    return (
        counts.groupBy("region")
        .agg((split_cost <= MAX_SPLIT_COST_RATIO * unsplit_cost).alias("useful"))
        .where("useful")
        .drop("useful")
    )


def _moved_into(members: DataFrame, cells: DataFrame) -> DataFrame:
    subregion = xxhash64("region", "cell")
    assigned = lookup(cells, members, ["region", "digest"], "inner")
    return assigned.withColumns(
        {"region": subregion, "marks": _append_mark_if(col("guest"), subregion)}
    ).drop("cell", "guest")


@dataclass(frozen=True)
class _Sets:
    """Sets whose items are dictionary-encoded as integers in ``range(universe)``."""

    items: np.ndarray
    offsets: np.ndarray
    universe: int

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> _Sets:
        encoded = lists.combine_chunks().flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        return cls(encoded.indices.to_numpy(), offsets, len(encoded.dictionary))

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def overlaps(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between ``rows`` and ``pivots``."""
        in_pivot = np.zeros((len(pivots), self.universe), bool)
        for i, pivot in enumerate(pivots):
            in_pivot[i, self.items[self.offsets[pivot] : self.offsets[pivot + 1]]] = (
                True
            )
        sizes = self.sizes(rows)
        matches = in_pivot.take(self.items[ranges(self.offsets[rows], sizes)], axis=1)
        overlap = np.zeros((len(rows), len(pivots)), np.int64)
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes)[:-1]
        for i, pivot_matches in enumerate(matches):
            overlap[non_empty, i] = np.add.reduceat(
                pivot_matches, starts[non_empty], dtype=np.int32
            )
        return overlap


def _join_in_task(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Count links within one task by recursively partitioning the members around pivots.

    Comparing a region with its pivots finds all links of those pivots, so they are removed and the rest is partitioned.
    ``replica_bits`` has one bit set for each split at which a member was replicated into the cell.
    """
    sets = _Sets.of(members["items"])
    marks = _Sets.of(members["marks"])
    link_counter = LinkCounter(members)
    regions = [(np.arange(len(members)), np.zeros(len(members), np.int64), 0)]
    while regions:
        rows, replica_bits, depth = regions.pop()
        pivots = rows[:NUM_PIVOTS]
        overlap = sets.overlaps(rows, pivots)
        union = sets.sizes(rows)[:, None] + sets.sizes(pivots) - overlap
        is_candidate = (
            (rows[:, None] > pivots)
            & (replica_bits[:, None] & replica_bits[:NUM_PIVOTS] == 0)
            & (marks.overlaps(rows, pivots) == 0)
        )
        row_idx, pivot_idx = np.nonzero(
            is_candidate
            & (overlap * threshold.denominator >= union * threshold.numerator)
        )
        link_counter.add(rows[row_idx], pivots[pivot_idx])
        rows = rows[NUM_PIVOTS:]
        replica_bits = replica_bits[NUM_PIVOTS:]
        if len(rows) < 2:
            continue
        primary_masks, replica_masks = _divide(
            1 - overlap[NUM_PIVOTS:] / union[NUM_PIVOTS:], float(1 - threshold)
        )
        cell_masks = primary_masks | replica_masks
        if (
            np.square(cell_masks.sum(axis=1)).sum()
            > MAX_SPLIT_COST_RATIO * len(rows) ** 2
        ):
            regions.append((rows, replica_bits, depth))
            continue
        for in_cell, is_replica in zip(cell_masks, replica_masks):
            if in_cell.sum() > 1:
                regions.append(
                    (
                        rows[in_cell],
                        (replica_bits | is_replica.astype(np.int64) << depth)[in_cell],
                        depth + 1,
                    )
                )
    return link_counter.rows()


def _divide(distances: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks per pivot: the members of its cell, and the members of higher-numbered cells in its window.

    The window is also capped at ``radius`` beyond the cell's outermost member, as nothing further can link into it.
    """
    distances, cell = distances.T, np.arange(distances.shape[1])[:, None]
    nearest_cell = distances.argmin(axis=0)
    cell_radius = np.where(cell == nearest_cell, distances, -np.inf).max(
        axis=1, keepdims=True
    )
    max_distance = (
        np.minimum(distances.min(axis=0) + 2 * radius, cell_radius + radius)
        + _TOLERANCE
    )
    return cell == nearest_cell, (cell < nearest_cell) & (distances <= max_distance)

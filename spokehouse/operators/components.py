"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, the number of
iterations is roughly logarithmic in the component size, and a node's adjacency list is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import IterationStager


def link_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build one edge per row with a shared ``value``, from its ``node`` to the smallest node with that value."""
    min_nodes = node_values.groupBy("value").agg(
        F.min("node").alias("neighbour"), count("*").alias("holders")
    )
    return lookup(
        node_values, min_nodes.where(col("holders") > 1), "value", "inner"
    ).select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``node`` and ``neighbour``.

    A component is identified by its smallest node. That node is omitted from the result, as are isolated nodes.
    """
    directed_edges = edges.where(col("node") != col("neighbour")).select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("neighbour"),
    )
    stager = IterationStager()
    edges = stager.stage(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = stager.stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return lookup(edges, next_hops, "neighbour").select(
        "node", coalesce("smallest", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    edges = lookup(edges, _min_neighbours(edges), "node", "inner")
    return edges.select(
        source_node.alias("node"), col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.where((col("end") == 0) & (col("degree") > 1)).isEmpty()

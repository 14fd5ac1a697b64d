"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators expect one row per non-null ``id`` with its ``parent``. They use pointer jumping: each iteration doubles
the distance covered from each node, so a depth of d takes about log2(d) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from spokehouse.operators.joins import lookup, union_all
from spokehouse.storage.scratch import IterationStager, Scratch


def compute_root_paths(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its root-to-node ``path`` of ids, which is null for nodes in or below a cycle.

    A root is a node whose parent is null or unknown.
    """
    scratch = Scratch(nodes.sparkSession)
    is_resolved = isnull("parent")
    state = scratch.stage(nodes.select("id", "parent", array("id").alias("path")))
    resolved = [state.where(is_resolved)]
    while True:
        pending = state.where(~is_resolved)
        ancestors = union_all([*resolved, pending]).toDF(
            "parent", "next_parent", "path_above"
        )
        path = coalesce(concat("path_above", "path"), "path")
        state = scratch.stage(
            lookup(pending, ancestors, "parent").select(
                "id", col("next_parent").alias("parent"), path.alias("path")
            )
        )
        # The shallowest pending node with a root always resolves. If none did, the rest are in or below cycles.
        if state.where(is_resolved).isEmpty():
            return union_all([*resolved, state.select("id")]).select("id", "path")
        resolved.append(state.where(is_resolved))


def compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its own ``amount`` and the ``size`` and ``total`` amount of its subtree.

    A subtree is a node and all its descendants, each counted once; all nodes in a cycle share the same subtree.
    The transitive closure is never materialised, so each iteration holds one row per node.
    """
    stager = IterationStager()
    initial_cols = {
        "size": lit(1).cast("bigint"),
        "total": col("amount"),
        "lowest": col("id"),
    }
    state = stager.stage(nodes.withColumns(initial_cols))
    while True:
        state = stager.stage(_pointer_jump(state))
        if _only_cycles_remain(state):
            break
    cycle_totals = state.groupBy("ring").agg(
        count("*").alias("ring_size"), F.sum("amount").alias("ring_total")
    )
    in_cycle = col("reached")
    return lookup(state, cycle_totals, "ring").select(
        "id",
        "amount",
        when(in_cycle, col("ring_size")).otherwise(col("size")).alias("size"),
        when(in_cycle, col("ring_total")).otherwise(col("total")).alias("total"),
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the distance n that the state covers.

    ``parent`` is the ancestor n levels up, ``size`` and ``total`` aggregate the nodes fewer than n levels down, and
    ``lowest`` is the smallest id fewer than n levels up. Once n spans a whole cycle, ``lowest`` identifies that cycle.
    """
    descendant_totals = state.groupBy(col("parent").alias("id")).agg(
        F.sum("size").alias("size_below"), F.sum("total").alias("total_below")
    )
    ancestors = state.select("id", "parent", "lowest").toDF(
        "parent", "next_parent", "ring"
    )
    return lookup(
        state.drop("ring").join(descendant_totals, "id", "left"), ancestors, "parent"
    ).select(
        "id",
        "amount",
        col("next_parent").alias("parent"),
        (col("size") + zeroifnull("size_below")).alias("size"),
        (col("total") + zeroifnull("total_below")).alias("total"),
        least("lowest", "ring").alias("lowest"),
        "ring",
        isnotnull("size_below").alias("reached"),
        (col("lowest") == col("ring")).alias("named"),
    )


def _only_cycles_remain(state: DataFrame) -> bool:
    """Return whether all reached nodes lie on cycles, which holds exactly when the jump is a bijection on them."""
    has_converged = count_distinct(when(col("named"), col("parent"))) == count("*")
    return state.where("reached").agg(has_converged).first()[0]

"""Gradient-boosted decision trees for binary classification, using only DataFrame operations.

Trees are grown level by level. One aggregation sums the logistic loss gradients by node, feature and bin, and the best
splits are chosen from those histograms (Chen and Guestrin, 2016). The fitted model is a single SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    exp,
    expr,
    percentile,
    posexplode,
)

from spokehouse.functions.names import quoted
from spokehouse.storage.scratch import Scratch

NUM_BINS = 32
L2_PENALTY = 1.0
# Approximate minimum loss reduction required for a split, in log-likelihood units.
MIN_GAIN = 1.0
ROWS_PER_TASK = 100_000


@dataclass
class Tree:
    """Decision tree where node ``n`` has children ``2n`` (value <= threshold) and ``2n + 1``. Leaves have no split."""

    cuts: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, node: int = 1, *, numbered: bool = False) -> str:
        """Return a SQL expression for a row's leaf value, or its leaf id if ``numbered`` is true."""
        if node not in self.cuts:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, threshold = self.cuts[node]
        left, right = (self.sql(2 * node + side, numbered=numbered) for side in (0, 1))
        return f"IF({quoted(feature)} <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts log-odds by summing the leaf values of all ``trees``."""

    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return an expression that computes the positive-class probability from the feature columns."""
        margin = expr(" + ".join(["0D", *(tree.sql() for tree in self.trees)]))
        return 1 / (1 + exp(-margin))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_trees: int = 20,
        max_depth: int = 3,
        learning_rate: float = 0.5,
    ) -> BoostedTrees:
        """Fit a boolean ``label`` from finite, non-null ``features``. Stops early if no split exceeds ``MIN_GAIN``."""
        with Scratch(df.sparkSession) as scratch:
            df = scratch.stage(
                df.select(col("label").cast("int"), *map(quoted, features))
            )
            quantile_levels = [i / NUM_BINS for i in range(1, NUM_BINS)]
            quantiles = (
                array_distinct(percentile(quoted(name), quantile_levels))
                for name in features
            )
            row_count, *edges = df.agg(count("*"), *quantiles).first()
            model = cls()
            if not row_count:
                return model
            binned_df = df.withColumn(
                "limits", array(*map(_bin_upper_bound, features, edges))
            )
            binned_df = scratch.stage(binned_df).coalesce(
                math.ceil(row_count / ROWS_PER_TASK)
            )
            for _ in range(max_trees):
                tree = _grow_tree(binned_df, features, model, max_depth, learning_rate)
                model = cls((*model.trees, tree))
                if not tree.cuts:
                    break
            return model


def _bin_upper_bound(feature: str, edges: list[float]) -> Column:
    """Return the upper bound of the bin containing the feature value."""
    edges_sql = ", ".join(f"{edge!r}D" for edge in edges)
    return expr(
        f"array_min(filter(array({edges_sql}, double('inf')), edge -> {quoted(feature)} <= edge))"
    )


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    tree, predicted = Tree(), col("predicted")
    scored_df = binned_df.withColumn("predicted", model.probability())
    # Round so that floating-point summation order cannot break ties between equally good splits.
    residual = F.round(F.sum(col("label") - predicted), 6).alias("residual")
    hessian = F.round(F.sum(predicted * (1 - predicted)), 6).alias("curvature")
    for level in range(max_depth):
        active_df = scored_df.withColumn("node", expr(tree.sql(numbered=True))).where(
            col("node") >= 1 << level
        )
        exploded_df = active_df.select(
            "node", "label", "predicted", posexplode("limits").alias("feature", "limit")
        )
        histograms = sorted(
            exploded_df.groupBy("node", "feature", "limit")
            .agg(residual, hessian)
            .collect()
        )
        for node, bins in groupby(histograms, attrgetter("node")):
            _split_node(tree, node, list(bins), features, learning_rate)
        if not any(node >= 1 << level for node in tree.cuts):
            break
    return tree


def _split_node(
    tree: Tree,
    node: int,
    bins: list[Row],
    features: Sequence[str],
    learning_rate: float,
) -> None:
    """Set the node's value (a Newton step), plus its best split and child values if the gain exceeds ``MIN_GAIN``."""

    def gain(residual: float, hessian: float) -> float:
        return residual**2 / (hessian + L2_PENALTY) / 2

    def newton_step(residual: float, hessian: float) -> float:
        return learning_rate * residual / (hessian + L2_PENALTY)

    totals = [
        sum(row[name] for row in bins if row.feature == 0)
        for name in ("residual", "curvature")
    ]
    tree.values[node], best_gain = newton_step(*totals), gain(*totals) + MIN_GAIN
    for feature, sorted_bins in groupby(bins, attrgetter("feature")):
        left_sums = (0.0, 0.0)
        for row in list(sorted_bins)[:-1]:
            left_sums = (left_sums[0] + row.residual, left_sums[1] + row.curvature)
            right_sums = (totals[0] - left_sums[0], totals[1] - left_sums[1])
            if (split_gain := gain(*left_sums) + gain(*right_sums)) > best_gain:
                best_gain, tree.cuts[node] = split_gain, (features[feature], row.limit)
                tree.values.update(
                    {
                        2 * node: newton_step(*left_sums),
                        2 * node + 1: newton_step(*right_sums),
                    }
                )

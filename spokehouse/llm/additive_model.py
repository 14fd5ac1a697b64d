"""Generalised additive model with pairwise interactions (GA2M) for binary classification.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013). The log-odds are
a sum of lookup table entries, with one table per feature, indexed by bin, and one per selected feature pair. Cyclic
boosting updates each table in turn with a shallow tree fitted to that table's features, scaled by the learning rate.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from spokehouse.llm.training import logistic

NUM_BINS = 64
TREE_DEPTH = 2
LEARNING_RATE = 0.1
L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model with bin ``edges`` per feature and a log-odds table per term (one or two feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 60,
        pairs: int = 8,
    ) -> AdditiveModel:
        """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals."""
        labels = labels.astype(np.float64)
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = [_compute_bin_edges(column) for column in features.T]
        bins = _bin_features(features, edges)
        margins = np.full(len(labels), intercept)
        tables = _boost(
            [(feature,) for feature in range(len(edges))],
            bins,
            labels,
            margins,
            num_rounds,
        )
        gains = {
            pair: _interaction_gain(
                *_build_histograms(_flat_bin_indices(bins, pair), pair, labels, margins)
            )
            for pair in itertools.combinations(range(len(edges)), 2)
        }
        tables |= _boost(
            sorted(gains, key=gains.get, reverse=True)[:pairs],
            bins,
            labels,
            margins,
            num_rounds,
        )
        return cls(edges, intercept, tables)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each row."""
        bins = _bin_features(features, self.edges)
        return np.column_stack(
            [
                table.take(_flat_bin_indices(bins, term))
                for term, table in self.tables.items()
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return logistic(self.intercept + self.contributions(features).sum(axis=1))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values: most at quantiles, the rest in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    num_gaps = NUM_BINS // 8
    quantiles = np.quantile(
        values, np.linspace(0, 1, NUM_BINS - num_gaps)[:-1], method="lower"
    )
    indices = np.union1d(
        np.searchsorted(distinct, quantiles),
        np.argsort(np.diff(distinct), kind="stable")[-num_gaps:],
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.searchsorted, edges, features.T))


def _term_shape(term: Term) -> tuple[int, ...]:
    return (NUM_BINS,) * len(term)


def _flat_bin_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    return np.ravel_multi_index([bins[feature] for feature in term], _term_shape(term))


def _build_histograms(
    bin_indices: np.ndarray, term: Term, labels: np.ndarray, margins: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and Hessians of the logistic loss for each bin of the term's lookup table."""
    predicted = logistic(margins)
    shape = _term_shape(term)
    row_stats = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(bin_indices, weights, np.prod(shape)).reshape(shape)
        for weights in row_stats
    ]


def _boost(
    terms: list[Term],
    bins: list[np.ndarray],
    labels: np.ndarray,
    margins: np.ndarray,
    num_rounds: int,
) -> dict:
    """Fit a lookup table for each term by cyclic boosting, updating ``margins`` in place."""
    tables = {term: np.zeros(_term_shape(term)) for term in terms}
    indices = {term: _flat_bin_indices(bins, term) for term in terms}
    for term in terms * num_rounds:
        update = LEARNING_RATE * _fit_tree(
            *_build_histograms(indices[term], term, labels, margins), TREE_DEPTH
        )
        tables[term] += update
        margins += update.take(indices[term])
    return tables


def _gain(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return residuals**2 / (hessians + L2_PENALTY)


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit a greedy regression tree to the histograms and return each bin's leaf value (a Newton step)."""
    best_gain = _gain(residuals.sum(), hessians.sum())
    best_split = None
    for axis in range(residuals.ndim if max_depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_sums = np.cumsum(
            [residuals.sum(other_axes), hessians.sum(other_axes)], axis=1
        )
        gains = (_gain(*left_sums) + _gain(*(left_sums[:, -1:] - left_sums)))[:-1]
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residuals.sum() / (hessians.sum() + L2_PENALTY))
    children = zip(np.split(residuals, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, max_depth - 1) for child in children], axis=best_split[1]
    )


def _interaction_gain(residuals: np.ndarray, hessians: np.ndarray) -> float:
    """Return the gain of the best four-quadrant split of a feature pair's histograms."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    return float(
        _gain(sum_quadrants(residuals), sum_quadrants(hessians)).sum(axis=0).max()
    )

"""Distributed maximum likelihood estimation for a small number of positive parameters."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fits typically converge in a few dozen iterations. Reaching this limit raises instead of returning a partial fit.
MAX_PASSES = 1000

# The parameters are optimised in log space, so these values are relative.
_FINITE_DIFFERENCE_STEP = 1e-3
_TOLERANCE = 1e-2
_MAX_STEP = 1.5
_PRIOR_SCALE = 3.0


class ConvergenceError(RuntimeError):
    """Raised when a model fit does not converge."""

    def __init__(self, model_name: str):
        super().__init__(
            f"the fit of {model_name} has not converged after {MAX_PASSES} passes"
        )


def maximize(
    df: DataFrame, log_likelihood: Column, initial_params: Mapping[str, float]
) -> dict[str, float]:
    """Return the parameters that maximise the sum of ``log_likelihood``, which references them as columns.

    Uses Newton's method. Each iteration scans the staged input once and sums the log-likelihood at a few points around
    the current estimate to approximate the gradient and Hessian, so a fit needs few scans and only those sums are
    collected to the driver. A weak prior centred on ``initial_params`` keeps the parameters finite when the data does
    not constrain them.
    """
    names = list(initial_params)
    prior_mean = np.log(list(initial_params.values()))
    axes = np.eye(len(names))
    axis_pairs = list(combinations_with_replacement(range(len(names)), 2))
    directions = _FINITE_DIFFERENCE_STEP * np.array(
        [axes[i] + axes[j] for i, j in axis_pairs]
    )
    offsets = np.vstack([np.zeros(len(names)), directions, -directions])

    best_point = prior_mean
    best_value = -np.inf
    step = np.zeros(len(names))
    for _ in range(MAX_PASSES):
        points = best_point + step + offsets
        values = _evaluate_log_likelihood(df, log_likelihood, names, np.exp(points))
        values -= 0.5 * (((points - prior_mean) / _PRIOR_SCALE) ** 2).sum(axis=1)
        if values[0] > best_value:
            best_point = points[0]
            best_value = values[0]
            step = _newton_step(values, axis_pairs, len(names))
        else:
            step = step / 2
        if np.abs(step).max() < _TOLERANCE:
            return dict(zip(names, np.exp(best_point + step).tolist()))
    raise ConvergenceError(", ".join(names))


def _evaluate_log_likelihood(
    df: DataFrame, log_likelihood: Column, names: list[str], points: np.ndarray
) -> np.ndarray:
    literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in point)})"
        for point in points.tolist()
    )
    exploded = df.selectExpr(
        "*", f"posexplode(array({literals})) AS (_point, _parameters)"
    ).selectExpr(
        "*", *(f"_parameters[{index}] AS {name}" for index, name in enumerate(names))
    )
    sums = dict(exploded.groupBy("_point").agg(F.sum(log_likelihood)).collect())
    return np.array([sums.get(point, 0.0) for point in range(len(points))])


def _newton_step(
    values: np.ndarray, axis_pairs: list[tuple[int, int]], num_params: int
) -> np.ndarray:
    """Compute an ascent step from central differences along each axis and each diagonal between two axes."""
    forward, backward = np.split(values[1:], 2)
    first_derivs = dict(
        zip(axis_pairs, (forward - backward) / (2 * _FINITE_DIFFERENCE_STEP))
    )
    second_derivs = dict(
        zip(
            axis_pairs,
            (forward + backward - 2 * values[0]) / _FINITE_DIFFERENCE_STEP**2,
        )
    )
    gradient = np.array([first_derivs[i, i] / 2 for i in range(num_params)])
    hessian = np.empty((num_params, num_params))
    for i, j in axis_pairs:
        hessian[i, j] = hessian[j, i] = (
            second_derivs[i, j] - (second_derivs[i, i] + second_derivs[j, j]) / 4
        ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), _PRIOR_SCALE**-2)
    )
    return step / max(1.0, np.abs(step).max() / _MAX_STEP)

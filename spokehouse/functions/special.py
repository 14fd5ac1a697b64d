"""Special mathematical functions that Spark lacks, implemented as native expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, log, sequence


def log_gamma(value: Column) -> Column:
    """Compute the log-gamma function of a positive value, accurate to about nine decimal places.

    Stirling's series is accurate only for large arguments, so it is evaluated at ``value + 4`` and adjusted using
    the gamma recurrence relation.
    """
    shifted = value + 4
    square = shifted**2
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    stirling = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + 0.5 * math.log(2 * math.pi)
        + correction
    )
    return stirling - log(value * (value + 1) * (value + 2) * (value + 3))


def hypergeometric(a: float, b: float, c: Column, z: Column, terms: Column) -> Column:
    """Approximate Gauss's hypergeometric function 2F1(a, b; c; z) for 0 <= z < 1 with a truncated power series."""

    def horner_step(acc: Column, n: Column) -> Column:
        return 1 + acc * z * (n + a) * (n + b) / ((n + c) * (n + 1))

    return aggregate(sequence(terms, lit(0)), lit(1.0), horner_step)

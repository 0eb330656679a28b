"""Tail probabilities for the statistical tests; Spark SQL has no error function."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_TERMS = 100
_MIN_PROBABILITY = 1e-300


def two_sided_normal_tail(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1.

    Computes erfc(z / sqrt 2) with a power series near zero and a continued fraction in the tail
    (Abramowitz and Stegun, 7.1.6 and 7.1.14), both evaluated from the last term to the first.
    """
    x = z / math.sqrt(2)
    term_indices = F.sequence(F.lit(_NUM_TERMS), F.lit(1))
    gaussian = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * 2 * x * x / (2 * k + 1)
    )
    fraction = F.aggregate(term_indices, x, lambda acc, k: x + k / 2 / acc)
    return _flush_to_zero(
        F.when(x <= 0, 1.0)
        .when(x < 2, 1 - 2 * x * gaussian * series)
        .otherwise(gaussian / fraction)
    )


def kolmogorov_tail(statistic: Column) -> Column:
    """Return the asymptotic Kolmogorov tail probability. Below 0.2 the series converges slowly to 1, so return 1."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_NUM_TERMS)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.pow(F.lit(-1.0), j - 1) * F.exp(-2 * j * j * statistic * statistic),
    )
    return _flush_to_zero(F.when(statistic < 0.2, 1.0).otherwise(2 * series))


def _flush_to_zero(probability: Column) -> Column:
    return F.when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)

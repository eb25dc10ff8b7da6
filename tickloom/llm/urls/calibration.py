"""Platt scaling: fit a logistic curve that maps a score to a rejection probability."""

from math import tanh
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 50
_RIDGE = 1e-9


class Calibration(NamedTuple):
    """A linear mapping from score to log-odds of rejection. Defaults to the identity."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        """Return the rejection probability, assuming equal class priors."""
        return (1 + F.tanh((self.slope * score + self.intercept) / 2)) / 2


def calibrate(scored: DataFrame) -> Calibration:
    """Fit a calibration to held-out `score` and `is_rejected` rows with balanced class weights.

    Spark aggregates the rows into a histogram with bin width 0.01. Scores are logs of count
    ratios, so there are at most a few thousand bins. Returns the default calibration if either
    class is missing.
    """
    bins = sorted(scored.groupBy(F.round("score", 2), "is_rejected").count().collect())
    class_counts = {
        label: sum(n for _, bin_label, n in bins if bin_label is label)
        for label in (False, True)
    }
    if not all(class_counts.values()):
        return Calibration()

    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = {
        False: 1 / (class_counts[False] + 2),
        True: 1 - 1 / (class_counts[True] + 2),
    }
    points = [
        (score, targets[label], count / class_counts[label])
        for score, label, count in bins
    ]
    params = Calibration(0.0, 0.0)
    for _ in range(_NEWTON_STEPS):
        params = _newton_step(params, points)
    return params


def _newton_step(
    params: Calibration, points: list[tuple[float, float, float]]
) -> Calibration:
    gradient = [0.0, 0.0]
    hessian = [_RIDGE, 0.0, _RIDGE]
    for score, target, weight in points:
        fitted = (1 + tanh((params.slope * score + params.intercept) / 2)) / 2
        for power in range(2):
            gradient[power] += weight * (target - fitted) * score**power
        for power in range(3):
            hessian[power] += weight * fitted * (1 - fitted) * score**power
    determinant = hessian[0] * hessian[2] - hessian[1] ** 2
    return Calibration(
        params.slope
        + (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant,
        params.intercept
        + (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant,
    )

"""Unpenalized logistic regression that detects when no unique finite solution exists.

MLlib's solvers return their last iterate when classes are separable. Newton's method distinguishes the two cases:
near a finite optimum its steps vanish, while on separable classes they tend to a direction that reduces no row's
margin. Each step is one aggregation. The features are re-centred and rescaled using the current row weights, so one
extreme outlier does not make the other values look constant.
"""

from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, least, lit, log1p, when

MAX_STEPS = 200

# Convergence is quadratic: once every row's relative change in log-odds is below this, one more step is enough.
CONVERGENCE_TOLERANCE = 1e-4

# Relative magnitude that is indistinguishable from zero in double-precision sums.
ROUNDING_TOLERANCE = 1e-13


class ConvergenceError(ArithmeticError):
    """The solver reached its step limit without finding the optimum or showing that none exists."""


class _IterationStats(NamedTuple):
    """Aggregate statistics for a set of coefficients and the step that produced them."""

    loss: float | None
    separates: bool
    change: float
    gradient: list[float]
    curvature: list[float]


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    warm_start: Sequence[float] | None = None,
    max_steps: int = MAX_STEPS,
) -> list[float] | None:
    """Fit the maximum-likelihood intercept and coefficients for a boolean label and standardized, non-null features.

    Returns None if there is no unique finite optimum: empty input, a single class, a constant or collinear feature, or
    separable classes. A ``warm_start`` near the optimum saves passes; a poor one is discarded, so it never changes the
    result. Raises :class:`ConvergenceError` after ``max_steps`` passes without finding or ruling out an optimum.
    """
    with suppress(ConvergenceError):
        if warm_start and (
            coefs := _maximise_likelihood(
                df, label, features, np.array(warm_start), max_steps // 10
            )
        ):
            return coefs
    return _maximise_likelihood(
        df, label, features, np.zeros(len(features) + 1), max_steps
    )


def _maximise_likelihood(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    coefs: np.ndarray,
    max_steps: int,
) -> list[float] | None:
    """Run Newton's method with step halving. ``coefs`` holds the log-odds at ``centre``, followed by the slopes."""
    centre = np.zeros(len(features))
    step = np.zeros(len(coefs))
    best_loss = np.inf
    is_full_step = False
    for _ in range(max_steps):
        stats = _evaluate(df, label, features, centre, coefs + step, step)
        if stats.loss is None or stats.separates:
            return None
        if stats.loss > best_loss * (1 + 1e-9):
            step, is_full_step = step / 2, False
            continue
        coefs, best_loss = coefs + step, stats.loss
        if not (update := _newton_step(stats)):
            return None
        shift, step = update
        centre, coefs[0] = centre + shift, coefs[0] + coefs[1:] @ shift
        if is_full_step and stats.change < CONVERGENCE_TOLERANCE:
            coefs += step
            return [float(coefs[0] - coefs[1:] @ centre), *coefs[1:].tolist()]
        is_full_step = True
    raise ConvergenceError(f"the logistic fit has not converged in {max_steps} steps")


def _newton_step(stats: _IterationStats) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the shift to the weighted feature mean and the Newton step in the re-centred coordinates.

    Returns None if the Hessian is singular. With the first pass's equal weights, this tests the design matrix's rank.
    """
    gradient = np.array(stats.gradient)
    hessian = np.zeros((len(stats.gradient),) * 2)
    upper_indices = np.triu_indices(len(gradient))
    hessian[upper_indices] = hessian.T[upper_indices] = stats.curvature
    if not (total_weight := hessian[0, 0]):
        return None
    shift = hessian[0, 1:] / total_weight
    centred_hessian = hessian[1:, 1:] - total_weight * np.outer(shift, shift)
    if (
        centred_hessian.diagonal() <= ROUNDING_TOLERANCE * hessian.diagonal()[1:]
    ).any():
        return None
    scale = np.sqrt(centred_hessian.diagonal())
    correlations = centred_hessian / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations).min(initial=1) <= ROUNDING_TOLERANCE:
        return None
    slope_step = (
        np.linalg.solve(correlations, (gradient[1:] - gradient[0] * shift) / scale)
        / scale
    )
    return shift, np.append(gradient[0] / total_weight, slope_step)


def _evaluate(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    centre: np.ndarray,
    coefs: np.ndarray,
    step: np.ndarray,
) -> _IterationStats:
    terms = [
        lit(1.0),
        *(
            col(name) - mean
            for name, mean in zip(features, centre.tolist(), strict=True)
        ),
    ]
    # The margin is positive for correctly classified rows. The other expressions use exp(-|margin|) to avoid overflow.
    sign = when(col(label), 1.0).otherwise(-1.0)
    margin = col("_margin")
    margin_delta = col("_gain")
    odds = col("_odds")
    margin_cols = {
        name: sign * sum(term * weight for term, weight in zip(terms, weights.tolist()))
        for name, weights in (("_margin", coefs), ("_gain", step))
    }
    residual = sign * when(margin > 0, odds).otherwise(1.0) / (1 + odds)
    variance = odds / ((1 + odds) * (1 + odds))
    scored_df = df.withColumns(margin_cols).withColumn("_odds", exp(-F.abs(margin)))
    [totals] = scored_df.agg(
        F.sum(log1p(odds) - least(margin, lit(0.0))),
        (F.min(margin) > 0)
        | (F.min(margin_delta) > -ROUNDING_TOLERANCE * F.max(margin_delta)),
        F.max(F.abs(margin_delta) / (1 + F.abs(margin))),
        array(*(F.sum(residual * term) for term in terms)),
        array(
            *(
                F.sum(variance * terms[i] * terms[j])
                for i, j in zip(*np.triu_indices(len(terms)))
            )
        ),
    ).collect()
    return _IterationStats(*totals)

"""Calibrate scores inflated by class-balanced training into probabilities using Platt scaling."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from leadloom.functions.logistic import log_loss, sigmoid
from leadloom.operators.profiles import PROFILE
from leadloom.sources.scratch import materialize

_MAX_PASSES = 200
_FIRST_DAMPING, _LEAST_DAMPING = 1e-3, 1e-14
_LOSS_TOLERANCE = 1e-14
# Stop after a step whose predicted decrease in mean loss is below this threshold.
_MIN_IMPROVEMENT = 1e-16


def recalibrate(scores: DataFrame) -> DataFrame:
    """Return each profile's calibrated lead ``probability``, fitted on all labels.

    The output includes the ``slope`` and ``intercept`` that map margins to probabilities. All three
    columns are null if the likelihood has no unique finite maximum.
    """
    scores = materialize(scores.select(*PROFILE, "label", "margin"))
    slope, intercept = (
        lit(value).cast("double") for value in fit_platt_scaling(scores) or (None, None)
    )
    return scores.select(
        *PROFILE,
        sigmoid(slope * col("margin") + intercept).alias("probability"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def fit_platt_scaling(scores: DataFrame) -> tuple[float, float] | None:
    """Estimate the slope and intercept by maximum likelihood.

    Returns None if a class is missing or the margins separate the classes. Uses Newton's method,
    increasing the damping whenever a step overshoots. Each step costs one aggregation over the
    distinct margins.
    """
    margin_counts = materialize(
        scores.groupBy("label", "margin").agg(count("*").alias("n"))
    )
    margin_ranges = margin_counts.groupBy("label").agg(
        F.min("margin").alias("low"),
        F.max("margin").alias("high"),
        F.sum("n").alias("n"),
    )
    class_stats = sorted(margin_ranges.collect())
    if len(class_stats) < 2:
        return None
    negatives, positives = class_stats
    if positives.low >= negatives.high or negatives.low >= positives.high:
        return None

    params = np.array([0.0, math.log(positives.n / negatives.n)])
    loss, gradient, hessian = _compute_loss_and_derivatives(margin_counts, params)
    damping_matrix, damping = hessian, _FIRST_DAMPING
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(hessian + damping * damping_matrix, gradient)
        if step @ gradient < _MIN_IMPROVEMENT:
            return tuple((params - step).tolist())
        trial = _compute_loss_and_derivatives(margin_counts, params - step)
        if trial[0] < loss + _LOSS_TOLERANCE:
            params, (loss, gradient, hessian) = params - step, trial
            damping = max(damping / 10, _LEAST_DAMPING)
        else:
            damping *= 100
    raise ArithmeticError(f"the calibration did not settle within {_MAX_PASSES} passes")


def _compute_loss_and_derivatives(
    margin_counts: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss, gradient and Hessian at the given slope and intercept."""
    slope, intercept = params.tolist()
    x = col("margin")
    z = col("z")
    p = col("p")
    label = col("label")
    residual, variance = p - label, p * (1 - p)
    terms = [
        log_loss(z, label),
        residual * x,
        residual,
        variance * x * x,
        variance * x,
        variance,
    ]
    loss, grad_slope, grad_intercept, hess_slope, hess_cross, hess_intercept = (
        margin_counts.withColumn("z", slope * x + intercept)
        .withColumn("p", sigmoid(z))
        .agg(*(F.sum(term * col("n")) / F.sum("n") for term in terms))
        .first()
    )
    return (
        loss,
        np.array([grad_slope, grad_intercept]),
        np.array([[hess_slope, hess_cross], [hess_cross, hess_intercept]]),
    )

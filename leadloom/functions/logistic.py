"""Column expressions for logistic regression on binary features, without an intercept."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
)

N_BANDS = 10
_MARGIN_DECIMALS = 9


def weight_at(weights: Column | str, feature_index: Column) -> Column:
    """Look up a feature's weight; 0 for a null weight, out-of-range index or missing model."""
    return coalesce(get(weights, feature_index), lit(0.0))


def weight_sum(weights: Column | str, feature_indices: Column | str) -> Column:
    """Sum the weights at the given feature indices."""
    return aggregate(
        feature_indices, lit(0.0), lambda acc, index: acc + weight_at(weights, index)
    )


def round_margin(margin: Column) -> Column:
    """Round a margin to nine decimals, so equal sums tie regardless of summation order."""
    return F.round(margin, _MARGIN_DECIMALS)


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a score; exactly 0.5 at a margin of 0."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(margin)) - label * margin`` in a form that cannot overflow."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin


def predicted_label(margin: Column) -> Column:
    """Return 1 for a score strictly above 0.5, otherwise 0."""
    return (margin > 0).cast("int")


def score_band(score: Column) -> Column:
    """Bucket a score into one of ten equal-width bands, numbered 0 to 9."""
    return least(floor(score * N_BANDS), lit(N_BANDS - 1)).cast("int")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted mean; null if the group's total weight is zero."""
    return try_divide(F.sum(value * weight), F.sum(weight))

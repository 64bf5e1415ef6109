"""Training diagnostics: training curves, gradient steps and evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    signum,
    when,
)

from leadloom.config import ZERO_TOLERANCE, Descent
from leadloom.functions.logistic import (
    log_loss,
    predicted_label,
    sigmoid,
    weighted_mean,
)
from leadloom.operators.evaluation import class_counts
from leadloom.operators.explanations import explode_weights
from leadloom.operators.scoring import with_weight_sum
from leadloom.sources.scratch import materialize


def explode_training_curves(fits: DataFrame) -> DataFrame:
    """Return one row per fit and training step, with the initial state as ``step_no`` 0."""
    point = col("point")
    return fits.select("*", posexplode("curve").alias("step_no", "point")).select(
        "model_id",
        "step_no",
        "point.log_loss",
        (point.log_loss + col("penalty") * point.l1_norm).alias("objective"),
        point.n_nonzero.cast("int").alias("n_nonzero"),
        when(col("step_no") > 0, point.change_norm).alias("change_norm"),
    )


def mean_log_loss(margin_col: str) -> Column:
    """Return an aggregate for the mean log loss of `margin_col`, weighted by ``weight``."""
    return weighted_mean(log_loss(col(margin_col), col("label")), col("weight"))


def held_out_accuracy(split_points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute class counts, train and test set sizes, and test ``accuracy`` per ``model_id``.

    `split_points` must include ``model_id, train_copies, test_copies``.
    """
    is_correct = (predicted_label(col("total")) == col("label")).cast("int")
    test_model_id = when(col("test_copies") > 0, col("model_id"))
    return (
        with_weight_sum(split_points, models, "total", test_model_id)
        .groupBy("model_id")
        .agg(
            *class_counts(),
            F.sum("train_copies").alias("n_train"),
            F.sum("test_copies").alias("n_test"),
            weighted_mean(is_correct, col("test_copies")).alias("accuracy"),
        )
        .withColumn("accuracy", when(col("n_train") > 0, col("accuracy")))
    )


def compute_gradient_step(
    examples: DataFrame, models: DataFrame, width: int, descent: Descent = Descent()
) -> DataFrame:
    """Compute each model's gradient on its examples and its weights after one descent step.

    Returns one row per feature that has a nonzero weight or appears in the model's examples.
    """
    residual = col("weight") * (sigmoid(col("total")) - col("label"))
    # Add sentinel column 0 to every example to get the total weight that normalizes the gradient.
    feature = explode(array_append("features", -1))
    sums = materialize(
        with_weight_sum(examples, models, "total")
        .select("model_id", "weight", "features", residual.alias("residual"))
        .withColumn("feature", feature)
        .groupBy("model_id", (col("feature") + 1).alias("column_no"))
        .agg(F.sum("residual").alias("residual"), F.sum("weight").alias("mass"))
    )
    example_weight_totals = sums.filter(col("column_no") == 0).select(
        "model_id", "mass"
    )
    saved_weights = explode_weights(models).filter(
        (col("weight") != 0) & (col("column_no") <= width)
    )

    old_weight = coalesce("weight", lit(0.0))
    gradient = coalesce("residual", lit(0.0)) / col("mass")
    updated = old_weight - descent.step_size * gradient
    thresholded_abs = greatest(
        F.abs(updated) - descent.step_size * descent.penalty, lit(0.0)
    )
    return (
        sums.filter(col("column_no") > 0)
        .drop("mass")
        .join(saved_weights, ["model_id", "column_no"], "full")
        .join(example_weight_totals, "model_id")
        .filter(col("residual").isNotNull() | (F.abs(old_weight) >= ZERO_TOLERANCE))
        .select(
            "model_id",
            "column_no",
            _zero_if_negligible(old_weight).alias("old_weight"),
            _zero_if_negligible(gradient).alias("gradient"),
            _zero_if_negligible(signum(updated) * thresholded_abs).alias("new_weight"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) >= ZERO_TOLERANCE, value).otherwise(0.0)

"""Fit a model to convergence with Spark ML's quasi-Newton solver."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, when

from leadloom.config import NATIONAL_MODEL_ID, Descent
from leadloom.functions.vectors import sparse_vector
from leadloom.operators.scoring import with_weight_sum
from leadloom.training.diagnostics import compute_gradient_step, mean_log_loss
from leadloom.training.trainer import as_national, create_fits_df

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-7
_MAX_SLOPE = 2e-4


def fit_optimum(
    weighted_points: DataFrame, width: int, descent: Descent = Descent()
) -> DataFrame:
    """Solve for the optimal national ``weights``, which gradient descent only approximates.

    Returns one row of ``model_id, weights, objective``, or no rows if there are no points or
    features.

    Raises:
        ArithmeticError: if the solver stops before reaching the minimum.
    """
    spark = weighted_points.sparkSession
    total_weight = weighted_points.agg(F.sum("weight")).first()[0]
    if not total_weight or not width:
        return create_fits_df(spark, []).select(
            "model_id", "weights", lit(0.0).alias("objective")
        )

    # Spark ML ignores constant features, so add a dummy row with no features. Its loss is constant,
    # so rescaling the penalty to account for its weight leaves the optimum unchanged.
    dummy_row = spark.sql(
        "SELECT 0 AS label, 1D AS weight, CAST(array() AS ARRAY<INT>) AS features"
    )
    examples = weighted_points.select("label", "weight", "features").union(dummy_row)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=descent.penalty * total_weight / (total_weight + 1),
        elasticNetParam=1.0,
        fitIntercept=False,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    lr_model = estimator.fit(
        examples.withColumn("features", sparse_vector("features", width))
    )
    weights = lr_model.coefficients.toArray() + 0.0

    model = create_fits_df(spark, [{"model_id": NATIONAL_MODEL_ID, "weights": weights}])
    _check_optimality(weighted_points, model, width, descent)
    margins = with_weight_sum(weighted_points, model, "total", lit(NATIONAL_MODEL_ID))
    objective = (
        margins.agg(mean_log_loss("total")).first()[0]
        + descent.penalty * abs(weights).sum()
    )
    return model.select("model_id", "weights", lit(float(objective)).alias("objective"))


def _check_optimality(
    points: DataFrame, model: DataFrame, width: int, descent: Descent
) -> None:
    """Check the KKT conditions for the L1-regularized objective.

    The penalty must cancel the gradient of each nonzero weight and bound that of each zero weight.
    """
    weight = col("old_weight")
    gradient = col("gradient")
    violation = when(weight == 0, F.abs(gradient) - descent.penalty).otherwise(
        F.abs(gradient + descent.penalty * signum(weight))
    )
    gradients = compute_gradient_step(
        as_national(points), model.select("model_id", "weights"), width, descent
    )
    max_violation = gradients.agg(F.max(violation)).first()[0] or 0.0
    if not max_violation <= _MAX_SLOPE:
        raise ArithmeticError(
            f"the fit did not converge: a slope of {max_violation:.2g} remains"
        )

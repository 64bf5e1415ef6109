"""Diagnostic model fits on the archive. The fitted models are not saved.

Unless noted otherwise, points are class-weighted instead of sampled, so results are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.explanations import explode_nonzero_weights, explode_weights
from leadloom.operators.metros import listed_metros
from leadloom.operators.profiles import build_points
from leadloom.operators.sampling import with_class_weights
from leadloom.operators.scoring import assign_points_to_models
from leadloom.queries.shared_sql import BALANCE, POINTS, WEIGHT_SUM
from leadloom.sources.master_list import model_width
from leadloom.sources.warehouse import Warehouse
from leadloom.training import studies
from leadloom.training.diagnostics import explode_training_curves, compute_gradient_step
from leadloom.training.optimum import fit_optimum
from leadloom.training.trainer import as_national, fit_models


def fit_national(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the national model on all visitors and return its nonzero weights."""
    fit = _fit_national_model(Warehouse(spark, folder))
    return explode_nonzero_weights(fit).select("column_no", "weight", "n_steps")


def training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national model's per-step training curve, for checking convergence."""
    return explode_training_curves(_fit_national_model(Warehouse(spark, folder))).drop(
        "model_id"
    )


def fit_metros(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per major metro using nationwide class weights; return the nonzero weights."""
    tables = Warehouse(spark, folder)
    model_ids = listed_metros(tables.impressions, tables.major_metros).toDF("model_id")
    examples = assign_points_to_models(_load_weighted_points(tables), model_ids)
    fits = fit_models(examples, model_width(tables.master))
    return explode_nonzero_weights(fits).select(
        "model_id", "column_no", "weight", "n_steps"
    )


def fit_to_optimum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national model's weights at the global minimum of its objective."""
    tables = Warehouse(spark, folder)
    fit = fit_optimum(_load_weighted_points(tables), model_width(tables.master))
    return explode_weights(fit).select("column_no", "weight", "objective")


def gradient_step(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift: each saved model's gradient on current data and its weights after one step."""
    tables = Warehouse(spark, folder)
    examples = assign_points_to_models(
        _load_weighted_points(tables), tables.saved_models
    )
    return compute_gradient_step(
        examples, tables.saved_models, model_width(tables.master)
    )


GRADIENT_STEP_SQL = f"""
WITH {POINTS}, {BALANCE},
examples AS (
    SELECT model_id, features,
        copies * (1 / (1 + exp(-{WEIGHT_SUM})) - label) / sum(copies) OVER (PARTITION BY model_id)
            AS pull
    FROM points JOIN class_weights USING (label) JOIN saved_models ON model_id IN ('0', metro_id)),
gradients AS (
    SELECT model_id, column_no, sum(pull) AS pull
    FROM (SELECT *, unnest(features) + 1 AS column_no FROM examples) GROUP BY ALL),
cells AS (
    SELECT model_id, column_no::INT AS column_no, coalesce(weights[column_no], 0) AS w
    FROM (SELECT *, unnest(generate_series(1, (FROM model_width))) AS column_no FROM saved_models)
    WHERE model_id IN (SELECT model_id FROM examples)),
stepped AS (
    SELECT *, coalesce(pull, 0) AS g, sign(w - g) * greatest(abs(w - g) - 0.005, 0) AS v
    FROM cells LEFT JOIN gradients USING (model_id, column_no))
SELECT model_id, column_no, if(abs(w) < 1e-9, 0, w) AS old_weight,
    if(abs(g) < 1e-9, 0, g) AS gradient, if(abs(v) < 1e-9, 0, v) AS new_weight
FROM stepped WHERE old_weight <> 0 OR pull IS NOT NULL
"""


def penalty_path(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the national model with five penalties to show the trade-off between sparsity and fit."""
    tables = Warehouse(spark, folder)
    return studies.compare_penalties(_load_points(tables), model_width(tables.master))


def cross_validate_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the penalty by five-fold cross-validation over visitors."""
    tables = Warehouse(spark, folder)
    return studies.cross_validate(_load_points(tables), model_width(tables.master))


def coefficient_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the stability of the national model's weights over 20 independent random samples."""
    tables = Warehouse(spark, folder)
    return studies.compute_coefficient_stability(
        _load_points(tables), model_width(tables.master)
    )


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much held-out accuracy is inflated by testing on copies of training visitors."""
    tables = Warehouse(spark, folder)
    return studies.compare_splits(_load_points(tables), model_width(tables.master))


def walk_forward_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest daily retraining: fit on the previous seven days and test on the next day."""
    tables = Warehouse(spark, folder)
    daily_points = build_points(tables.impressions, tables.master, by=["log_day"])
    return studies.evaluate_walk_forward(daily_points, model_width(tables.master))


def _load_points(tables: Warehouse) -> DataFrame:
    return build_points(tables.impressions, tables.master)


def _load_weighted_points(tables: Warehouse) -> DataFrame:
    return with_class_weights(_load_points(tables).drop("user_tag"))


def _fit_national_model(tables: Warehouse) -> DataFrame:
    return fit_models(
        as_national(_load_weighted_points(tables)), model_width(tables.master)
    )

"""Retraining jobs for production models. The existing release is never modified."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    lit,
    transform,
    when,
)

from leadloom.config import ZERO_TOLERANCE, Settings
from leadloom.functions.logistic import weight_at
from leadloom.operators.periods import DAYS_PER_WEEK, with_early_flag
from leadloom.operators.profiles import build_points
from leadloom.operators.quality import extend_master_list
from leadloom.operators.sampling import with_class_weights
from leadloom.operators.scoring import assign_points_to_models, with_weight_sum
from leadloom.plans.publish import publish_models
from leadloom.sources.master_list import model_width
from leadloom.sources.releases import ModelSet, Release
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.training.diagnostics import mean_log_loss
from leadloom.training.trainer import fit_models


def refit_from_saved(
    points: DataFrame,
    master: DataFrame,
    models: DataFrame,
    release: Release,
    settings: Settings = Settings(),
) -> DataFrame:
    """Refit each model, warm-starting from its saved weights, and publish the result as `release`.

    Returns ``model_id, n_steps, weights`` as saved. A model without points keeps its weights,
    resized to the master list's current width. Near-zero weights are saved as 0.
    """

    def threshold_weight(zero: Column, feature_index: Column) -> Column:
        weight = weight_at("weights", feature_index)
        return when(F.abs(weight) >= ZERO_TOLERANCE, weight).otherwise(zero)

    release.begin()
    with scratch_scope(release.spark):
        width = model_width(master)
        examples = assign_points_to_models(
            with_class_weights(points, settings.sampling), models
        )
        fits = fit_models(examples, width, settings.descent, starts=models)
        skipped_models = models.join(fits, "model_id", "anti").withColumn(
            "n_steps", lit(0)
        )
        weights = transform(array_repeat(lit(0.0), width), threshold_weight).alias(
            "weights"
        )
        refitted = fits.unionByName(skipped_models, allowMissingColumns=True)
        refitted = materialize(refitted.select("model_id", "n_steps", weights))
        publish_models(release, ModelSet(master, refitted, settings.segments))
    return release.saved_so_far()


def retrain_with_new_segments(
    impressions: DataFrame,
    old_prefix: str,
    new_prefix: str,
    settings: Settings = Settings(),
) -> Release:
    """Add columns for segment ids missing from the old master list, then run `refit_from_saved`.

    The new release uses the extended list and inherits the old release's lead and ignored ids.
    """
    spark = impressions.sparkSession
    old_release = Release.in_service(spark, old_prefix)
    new_release = Release(spark, new_prefix)
    new_release.begin()
    with scratch_scope(spark):
        master, models, rules = old_release.load()
        # Truncate to the old list's width so that new segments do not inherit orphaned weights.
        initial_models = models.withColumn(
            "weights", F.slice("weights", 1, model_width(master))
        )
        new_master = materialize(extend_master_list(master, impressions).drop("is_new"))
        points = build_points(impressions, new_master, rules)
        refit_from_saved(
            points,
            new_master,
            initial_models,
            new_release,
            replace(settings, segments=rules),
        )
    return new_release


def promote_better_models(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    release: Release,
    settings: Settings = Settings(),
    n_days: int = DAYS_PER_WEEK,
    min_gain: float = 0.001,
) -> DataFrame:
    """Train a challenger for each model on the first `n_days` days and evaluate on the rest.

    `release` gets the challenger where it reduces log loss by more than `min_gain`, and the
    current weights otherwise. Returns the release's ``promotions`` report.
    """
    release.begin()
    with scratch_scope(release.spark):
        challengers, evaluation = _train_and_evaluate_challengers(
            impressions, master, models, settings, n_days, min_gain
        )
        report = release.report("promotions").replace(evaluation)
        promoted = report.filter(col("promoted"))
        new_models = challengers.join(promoted, "model_id", "semi").select(
            "model_id", "weights"
        )
        retained_models = models.join(promoted, "model_id", "anti").select(
            "model_id", "weights"
        )
        selected_models = materialize(new_models.union(retained_models))
        publish_models(release, ModelSet(master, selected_models, settings.segments))
    return report


def _train_and_evaluate_challengers(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    settings: Settings,
    n_days: int,
    min_gain: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the challenger models and a report comparing each with its production model."""
    rows = with_early_flag(impressions, n_days)
    points = build_points(rows, master, settings.segments, by=["early"])
    examples = assign_points_to_models(
        with_class_weights(points, settings.sampling, by="early"), models
    )
    train = examples.filter(col("early"))
    test = examples.filter(~col("early"))
    challengers = fit_models(train, model_width(master), settings.descent)

    losses = (
        with_weight_sum(with_weight_sum(test, models, "old"), challengers, "new")
        .groupBy("model_id")
        .agg(
            count("*").alias("n_test"),
            mean_log_loss("old").alias("old_loss"),
            mean_log_loss("new").alias("new_loss"),
        )
    )
    is_improved = col("old_loss") - col("new_loss") > min_gain
    return challengers, (
        models.select("model_id")
        .join(
            train.groupBy("model_id").agg(count("*").alias("n_train")),
            "model_id",
            "left",
        )
        .join(losses, "model_id", "left")
        .fillna({"n_train": 0, "n_test": 0})
        .withColumn("new_loss", when(col("n_train") > 0, col("new_loss")))
        .withColumn("promoted", coalesce(is_improved, lit(False)))
    )

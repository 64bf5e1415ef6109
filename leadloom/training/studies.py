"""Tuning and validation studies that fit many variants of the national model in parallel."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    element_at,
    explode,
    lit,
    min_by,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from leadloom.config import Settings
from leadloom.functions.logistic import round_margin
from leadloom.operators.evaluation import auc
from leadloom.operators.explanations import explode_weights, with_sparsity
from leadloom.operators.periods import DAYS_PER_WEEK, log_days, trailing_points
from leadloom.operators.sampling import (
    compute_sampling_rates,
    with_copy_counts,
    train_copies_by_run,
    with_class_weights,
    with_folds,
)
from leadloom.operators.scoring import with_weight_sum
from leadloom.sources.scratch import materialize
from leadloom.training.diagnostics import held_out_accuracy, mean_log_loss
from leadloom.training.trainer import as_national, fit_models

PENALTIES = (0.0005, 0.002, 0.005, 0.02, 0.05)


def compare_penalties(
    points: DataFrame,
    width: int,
    settings: Settings = Settings(),
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Report model sparsity and final training loss for each L1 penalty."""
    examples = as_national(with_class_weights(points, settings.sampling))
    fits = fit_models(examples, width, settings.descent, penalties=penalties)
    final_loss = element_at("curve", -1).log_loss.alias("log_loss")
    return with_sparsity(fits).select(
        "penalty", "n_steps", "columns_used", "l1_norm", final_loss
    )


def cross_validate(
    points: DataFrame,
    width: int,
    settings: Settings = Settings(),
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Compute test loss per penalty and visitor fold; mark the best on average as ``chosen``."""
    folds = lit(list(range(1, n_folds + 1)))
    exploded_penalty = explode(lit([float(penalty) for penalty in penalties]))
    points = with_class_weights(points, settings.sampling)
    points = with_folds(points, n_folds, settings.sampling.seed)

    train_weights = transform(
        folds, lambda fold: (fold != col("fold")).cast("int") * col("weight")
    )
    examples = as_national(points.withColumn("weight", train_weights))
    fits = fit_models(
        examples, width, settings.descent, penalties=penalties, n_samples=n_folds
    )
    fits = fits.withColumn("model_id", concat_ws("/", col("sample_no") + 1, "penalty"))

    test_points = points.withColumn("penalty", exploded_penalty)
    has_training_data = (
        col("fold").cast("string").isin(fits.select(split("model_id", "/")[0]))
    )
    losses = (
        with_weight_sum(test_points, fits, "total", concat_ws("/", "fold", "penalty"))
        .groupBy("penalty", "fold")
        .agg(count("*").alias("n_test"), mean_log_loss("total").alias("test_loss"))
        .withColumn("test_loss", when(has_training_data, col("test_loss")))
    )
    grid = points.sparkSession.range(1).select(exploded_penalty.alias("penalty"))
    results = materialize(
        grid.withColumn("fold", explode(folds))
        .join(losses, ["penalty", "fold"], "left")
        .fillna({"n_test": 0})
    )
    best_penalty = (
        results.groupBy("penalty")
        .agg(avg("test_loss").alias("mean"))
        .dropna()
        .agg(min_by("penalty", struct(F.round("mean", 12), -col("penalty"))))
    )
    return results.withColumn(
        "chosen", col("penalty").eqNullSafe(best_penalty.scalar())
    )


def compute_coefficient_stability(
    points: DataFrame, width: int, settings: Settings = Settings(), n_runs: int = 20
) -> DataFrame:
    """Summarize how each feature's weight varies across `n_runs` independent samples."""
    points = materialize(points)
    copy_counts = train_copies_by_run(
        compute_sampling_rates(points, settings.sampling), settings.sampling, n_runs
    )
    examples = as_national(points.withColumn("weight", copy_counts))
    fits = fit_models(examples, width, settings.descent, n_samples=n_runs)

    # Zero weights and runs with an empty training sample have no rows; n_runs counts them as zeros.
    weight, n_nonzero = col("weight"), count("*")
    sum_squared_deviations = n_nonzero * (
        var_pop(weight) + avg(weight) ** 2 * (1 - n_nonzero / n_runs)
    )
    weight_stats = (
        explode_weights(fits.select("weights"))
        .filter(weight != 0)
        .groupBy("column_no")
        .agg(
            count_if(weight > 0).cast("int").alias("n_positive"),
            count_if(weight < 0).cast("int").alias("n_negative"),
            (F.sum(weight) / n_runs).alias("mean_weight"),
            sqrt(try_divide(sum_squared_deviations, lit(n_runs - 1))).alias(
                "sd_weight"
            ),
        )
    )
    return (
        points.select(explode("features").alias("feature"))
        .groupBy((col("feature") + 1).alias("column_no"))
        .agg(count("*").alias("n_users"))
        .join(weight_stats, "column_no", "left")
        .fillna(0)
    )


def compare_splits(
    points: DataFrame, width: int, settings: Settings = Settings()
) -> DataFrame:
    """Compare held-out accuracy when the same sample is split by ``copy`` and by ``visitor``.

    The difference measures the data leakage caused by testing on copies of training visitors.
    """
    points = materialize(points)
    rates = compute_sampling_rates(points, settings.sampling)
    samples = (
        with_copy_counts(
            points, rates, replace(settings.sampling, split_by_visitor=by_visitor)
        ).withColumn("model_id", lit(name))
        for name, by_visitor in (("copy", False), ("visitor", True))
    )
    split_points = materialize(reduce(DataFrame.union, samples))
    fits = fit_models(
        split_points.withColumn("weight", col("train_copies")), width, settings.descent
    )
    n_leaked = F.sum(when(col("train_copies") > 0, col("test_copies")).otherwise(0))
    return (
        held_out_accuracy(split_points, fits)
        .join(
            split_points.groupBy("model_id").agg(n_leaked.alias("n_test_seen")),
            "model_id",
        )
        .select(
            col("model_id").alias("split_by"),
            "n_train",
            "n_test",
            "n_test_seen",
            "accuracy",
        )
    )


def evaluate_walk_forward(
    daily_points: DataFrame,
    width: int,
    settings: Settings = Settings(),
    n_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """For each day with enough history, train on the previous `n_days` and test on that day."""
    weighted_points = with_class_weights(daily_points, settings.sampling, by="log_day")
    days = log_days(weighted_points)
    test_days = [day for day in days if (day - days[0]).days >= n_days]

    windows = trailing_points(
        weighted_points, [day - timedelta(days=1) for day in test_days], n_days
    )
    windows = windows.withColumn("model_id", date_add("as_of_day", 1).cast("string"))
    train_points = with_class_weights(windows, settings.sampling, by="model_id")
    fits = fit_models(train_points, width, settings.descent)

    test_points = weighted_points.filter(col("log_day").isin(test_days))
    test_points = test_points.withColumn("model_id", col("log_day").cast("string"))
    test_points = with_weight_sum(test_points, fits, "total").withColumn(
        "margin", round_margin(col("total"))
    )
    return (
        test_points.groupBy("model_id", "log_day")
        .agg(count("*").alias("n_test"), mean_log_loss("total").alias("log_loss"))
        .join(auc(test_points, "model_id"), "model_id")
        .join(
            train_points.groupBy("model_id").agg(count("*").alias("n_train")),
            "model_id",
            "left",
        )
        .join(fits, "model_id", "left")
        .fillna({"n_train": 0, "n_steps": 0})
        .select("log_day", "n_train", "n_test", "n_steps", "log_loss", "auc")
    )

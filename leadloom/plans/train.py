"""Training jobs that fit models and publish them as a release."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.config import Settings
from leadloom.operators.profiles import build_points
from leadloom.operators.sampling import (
    compute_sampling_rates,
    with_copy_counts,
    with_class_weights,
)
from leadloom.operators.scoring import assign_points_to_models, with_national_id
from leadloom.plans.prepare import find_metros, load_log_rows
from leadloom.plans.publish import publish_models, publish_saved_models
from leadloom.sources.master_list import load_master_list, model_width
from leadloom.sources.releases import ModelSet, Release
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.sources.text_files import Paths
from leadloom.training.diagnostics import held_out_accuracy
from leadloom.training.trainer import fit_models

logger = logging.getLogger(__name__)

SAVED_COLUMNS = ("model_id", "n_steps", "weights")
_COUNT_COLUMNS = ["n_users", "n_leads", "n_train", "n_test"]


def train_from_logs(
    spark: SparkSession,
    log_paths: Paths,
    master_list_paths: Paths,
    metro_names: DataFrame,
    prefix: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the national model and one per major metro from raw files, and publish them.

    Returns the report from `train_release`. An interrupted run can be retried with the same prefix.

    Raises:
        FileExistsError: if `prefix` already contains a published release.
    """
    release = Release(spark, prefix)
    release.begin()
    with scratch_scope(spark):
        master = load_master_list(spark, master_list_paths, release.reports_folder)
        log_rows = load_log_rows(spark, log_paths, release.reports_folder, settings)
        return train_from_parsed_rows(log_rows, master, metro_names, release, settings)


def train_from_parsed_rows(
    log_rows: DataFrame,
    master: DataFrame,
    metro_names: DataFrame,
    release: Release,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and publish models like `train_from_logs`, starting from parsed log rows."""
    metros = find_metros(log_rows, metro_names, release.report("metros"), settings)
    points = build_points(log_rows, master, settings.segments)
    return train_release(points, master, with_national_id(metros), release, settings)


def train_release(
    points: DataFrame,
    master: DataFrame,
    model_ids: DataFrame,
    release: Release,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train, evaluate and publish the models in `model_ids` using one class-balanced sample.

    Writes the ``accuracy`` and ``top_variables`` reports to the release.

    Returns:
        Per ``model_id``: ``n_users, n_leads, n_train, n_test, accuracy, weights``. A model without
        training samples has null weights and is not saved; scoring falls back to the national one.
    """
    release.begin()
    with scratch_scope(release.spark):
        points, model_ids = materialize(points), materialize(model_ids)
        sample = with_copy_counts(
            points, compute_sampling_rates(points, settings.sampling), settings.sampling
        )
        model_points = assign_points_to_models(materialize(sample), model_ids)
        examples = model_points.withColumn("weight", col("train_copies"))
        models = fit_models(examples, model_width(master), settings.descent).select(
            *SAVED_COLUMNS
        )

        results = model_ids.join(
            held_out_accuracy(model_points, models), "model_id", "left"
        )
        results = release.report("accuracy").replace(results.fillna(0, _COUNT_COLUMNS))
        publish_models(release, ModelSet(master, models, settings.segments))
    return results.join(
        release.saved_so_far().select("model_id", "weights"), "model_id", "left"
    )


def train_in_stages(
    points: DataFrame,
    master: DataFrame,
    model_ids: DataFrame,
    release: Release,
    settings: Settings = Settings(),
    n_stages: int = 2,
    should_stop: Callable[[], bool] | None = None,
) -> list[str]:
    """Fit and save class-weighted models in stages, publish them, and return the newly fitted ids.

    A failed run loses at most one stage: on restart, only the missing models are fitted. Class
    weighting is deterministic, so the resulting release is the same. `should_stop` is called
    after each save so that a run can exit early to meet a deadline.
    """
    if release.is_published():
        logger.info("%s is complete already", release.prefix)
        return []
    with scratch_scope(release.spark):
        examples = assign_points_to_models(
            with_class_weights(points, settings.sampling), model_ids
        )
        all_ids = sorted(_collect_model_ids(examples))
        saved_ids = (
            _collect_model_ids(release.saved_so_far())
            if release.has_models()
            else set()
        )
        width, fitted_ids = model_width(master), []

        for stage in range(n_stages):
            missing_ids = [
                model_id
                for model_id in all_ids[stage::n_stages]
                if model_id not in saved_ids
            ]
            if missing_ids or not release.has_models():
                stage_rows = examples.filter(col("model_id").isin(missing_ids))
                release.save(
                    fit_models(stage_rows, width, settings.descent).select(
                        *SAVED_COLUMNS
                    )
                )
                fitted_ids += missing_ids
                if should_stop and should_stop():
                    return fitted_ids
    publish_saved_models(
        release, ModelSet(master, release.saved_so_far(), settings.segments)
    )
    return fitted_ids


def _collect_model_ids(df: DataFrame) -> set[str]:
    return {row.model_id for row in df.select("model_id").distinct().collect()}

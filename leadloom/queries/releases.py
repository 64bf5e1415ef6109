"""Jobs that train on the log archive and publish a release, plus release rollback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from leadloom.operators.explanations import (
    rank_variables,
    explode_nonzero_weights,
    with_sparsity,
)
from leadloom.operators.metros import listed_metros
from leadloom.operators.profiles import PROFILE, build_points, collect_segments
from leadloom.operators.scoring import national_id, with_national_id
from leadloom.plans.predict import rescore_profiles
from leadloom.plans.publish import publish_coefficients, publish_models
from leadloom.plans.retrain import (
    promote_better_models,
    refit_from_saved,
    retrain_with_new_segments,
)
from leadloom.plans.train import train_in_stages, train_release
from leadloom.queries.shared_sql import IMPORTED_WEIGHTS, SCORES, imported_scores
from leadloom.sources.coefficients import (
    get_accepted_weights,
    validate_coefficient_files,
    read_coefficient_files,
)
from leadloom.sources.master_list import ENTRY_COLUMNS, load_master_list
from leadloom.sources.releases import Release
from leadloom.sources.scratch import materialize, scratch_path
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.warehouse import Warehouse


def train_national_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a national model trained on a balanced sample; return its variables and accuracy."""
    points, master = _load_points_and_master(Warehouse(spark, folder))
    report = train_release(
        points, master, national_id(spark), _create_scratch_release(spark)
    )
    return (
        rank_variables(report, master, limit=None)
        .join(report, "model_id")
        .select("place", *ENTRY_COLUMNS, "weight", "n_test", "accuracy")
    )


def train_metros_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and publish one model per major metro from one nationally balanced sample."""
    tables = Warehouse(spark, folder)
    model_ids = listed_metros(tables.impressions, tables.major_metros).toDF("model_id")
    return train_release(
        *_load_points_and_master(tables), model_ids, _create_scratch_release(spark)
    )


def train_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by stopping a training run after its first stage and resuming it.

    Returns one row per model in the completed release, with the number of times it was saved.
    """
    tables = Warehouse(spark, folder)
    points, master = _load_points_and_master(tables)
    model_ids = with_national_id(listed_metros(tables.impressions, tables.major_metros))
    release = _create_scratch_release(spark)
    train_args = (materialize(points), master, model_ids, release)
    train_in_stages(*train_args, should_stop=lambda: True)
    train_in_stages(*train_args)
    return (
        with_sparsity(release.saved_so_far())
        .groupBy("model_id")
        .agg(
            *(F.max(name).alias(name) for name in ("n_steps", "n_nonzero", "l1_norm")),
            count("*").cast("int").alias("times_saved"),
        )
    )


def warm_start_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start each model from its saved weights, publish it and return its nonzero weights."""
    tables = Warehouse(spark, folder)
    models = refit_from_saved(
        *_load_points_and_master(tables),
        tables.saved_models,
        _create_scratch_release(spark),
    )
    return explode_nonzero_weights(models).select(
        "model_id", "column_no", "weight", "n_steps"
    )


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain each saved model on the first week and promote it if it does better on later data."""
    tables = Warehouse(spark, folder)
    return promote_better_models(
        tables.impressions,
        tables.master,
        tables.saved_models,
        _create_scratch_release(spark),
    )


def extend_and_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain every saved model with the newly seen segments and read back the published files.

    Returns every weight in the JSON files with its column number and rank among the top variables.
    """
    tables = Warehouse(spark, folder)
    old_release = _create_scratch_release(spark)
    publish_models(old_release, tables.model_set)
    new_release = retrain_with_new_segments(
        tables.impressions, old_release.prefix, _create_scratch_release(spark).prefix
    )

    extended_master = load_master_list(
        spark, new_release.master_file, scratch_path(spark, "rejects")
    )
    validated_files = validate_coefficient_files(
        read_coefficient_files(spark, new_release.json_folder)
    )
    known_segments = (
        old_release.master_list()
        .select("segment_id", lit(False).alias("is_new"))
        .distinct()
    )
    grouped_ranks = (
        new_release.report("top_variables").read().groupBy("model_id", "segment_id")
    )
    return (
        get_accepted_weights(validated_files, extended_master)
        .withColumn("segment_id", col("segment_key").cast("bigint"))
        .join(known_segments, "segment_id", "left")
        .fillna({"is_new": True})
        .join(
            grouped_ranks.agg(F.min("place").alias("place")),
            ["model_id", "segment_id"],
            "left",
        )
        .select("model_id", "segment_id", "column_no", "is_new", "weight", "place")
    )


def release_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Test rollback by superseding the JSON release with the saved models, then withdrawing them.

    Returns the scores of the stored profiles after the rollout and after the rollback.
    """
    tables = Warehouse(spark, folder)
    releases_path = scratch_path(spark, "releases")
    output_path = scratch_path(spark, "serving")
    store = SnapshotTable(spark, f"{output_path}/profiles")
    profiles = store.replace(collect_segments(tables.impressions))

    def rescore_for_stage(stage: str) -> DataFrame:
        scores = rescore_profiles(profiles, releases_path, output_path).withColumn(
            "stage", lit(stage)
        )
        return materialize(
            scores.select("stage", *PROFILE, "release_name", "model_id", "score")
        )

    new_release = Release(spark, f"{releases_path}/v10")
    publish_coefficients(
        tables.coefficient_files, Release(spark, f"{releases_path}/v9")
    )
    publish_models(new_release, tables.model_set)
    rollout_scores = rescore_for_stage("rollout")
    new_release.withdraw()
    return rollout_scores.union(rescore_for_stage("rollback"))


RELEASE_ROLLBACK_SQL = f"""
WITH {SCORES}, {IMPORTED_WEIGHTS}, {imported_scores("SELECT model_id FROM accepted")}
SELECT 'rollout' AS stage, user_tag, metro_id, 'v10' AS release_name, model_id, score FROM scores
UNION ALL SELECT 'rollback', user_tag, metro_id, 'v9', model_id, score FROM imported_scores
"""


def _load_points_and_master(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    # A release is written in several steps, all of which must see the same master list.
    master = materialize(tables.master)
    return build_points(tables.impressions, master), master


def _create_scratch_release(spark: SparkSession) -> Release:
    return Release(spark, scratch_path(spark, "release"))

"""Batch scoring jobs for raw log files and the archive."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit

from leadloom.config import SegmentRules, Settings
from leadloom.operators.periods import DAYS_PER_WEEK, log_days
from leadloom.operators.profiles import PROFILE, build_points, points_from_tokens
from leadloom.operators.scoring import (
    score_points,
    with_feature_count,
    with_national_id,
)
from leadloom.operators.segments import moved_segments
from leadloom.plans.prepare import find_metros, load_log_rows
from leadloom.plans.publish import publish_from_json
from leadloom.plans.train import train_from_parsed_rows
from leadloom.sources.coefficients import write_coefficient_files
from leadloom.sources.master_list import load_master_list
from leadloom.sources.paths import StoragePath
from leadloom.sources.releases import ModelSet, Release
from leadloom.sources.scratch import scratch_scope
from leadloom.sources.tables import DailyTable, SnapshotTable
from leadloom.sources.text_files import Paths

logger = logging.getLogger(__name__)

SCORE_COLUMNS = (*PROFILE, "label", "n_features", "model_id", "score")


def predict_from_logs(
    spark: SparkSession,
    log_paths: Paths,
    prefix: str,
    output_dir: str,
    master_list: Paths | None = None,
    metro_names: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score the visitors in raw log files, overwriting the table ``<output_dir>/scores``.

    Args:
        spark: the Spark session.
        log_paths: the raw log files.
        prefix: the path of a release, or a directory of releases whose active release is used.
        output_dir: the directory for the scores, and for ``reports`` on invalid lines and metros.
        master_list: the current master list file, to validate and to check for segments that have
            moved since training. Scoring always uses the release's own master list and rules.
        metro_names: ``metro_name`` rows that restrict which metro models are used. By default all
            models are used; if empty, only the national model is.
        settings: options for reading the logs.
    """
    release = Release.in_service(spark, prefix)
    reports_dir = f"{output_dir}/reports"
    with scratch_scope(spark):
        if master_list:
            _report_moved_segments(
                release, load_master_list(spark, master_list, reports_dir), reports_dir
            )
        scores, _ = _score_logs(log_paths, release, reports_dir, metro_names, settings)
        return _store_scores(scores, release, output_dir)


def predict_from_json(
    spark: SparkSession,
    json_path: str,
    prefix: str,
    log_paths: Paths,
    output_dir: str,
    metro_names: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish JSON coefficient files under `prefix`, then run `predict_from_logs` with that release.

    A rerun with the same files reuses the published release and only overwrites the scores.
    """
    publish_from_json(spark, json_path, prefix, settings.segments)
    return predict_from_logs(
        spark, log_paths, prefix, output_dir, None, metro_names, settings
    )


def score_and_export(
    spark: SparkSession,
    log_paths: Paths,
    prefix: str,
    output_dir: str,
    metro_names: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score as in `predict_from_logs`, export for downstream use, and return the exported scores.

    Writes the tags and scores to ``<output_dir>/list`` with `export_scores`, and the models in use
    to ``<output_dir>/models`` as JSON files. A rerun overwrites both directories.
    """
    release = Release.in_service(spark, prefix)
    output_path = StoragePath(spark, output_dir)
    with scratch_scope(spark), (output_path / "models").replacement() as staging_dir:
        scores, model_set = _score_logs(
            log_paths, release, f"{output_dir}/reports", metro_names, settings
        )
        write_coefficient_files(model_set.models, model_set.master, staging_dir.uri)
        return export_scores(scores, output_dir)


def rescore_profiles(profiles: DataFrame, prefix: str, output_dir: str) -> DataFrame:
    """Score stored profiles from their ``segments`` column and overwrite ``<output_dir>/scores``.

    Uses the active release at `prefix` and records its name in ``release_name``.
    """
    release = Release.in_service(profiles.sparkSession, prefix)
    with scratch_scope(release.spark):
        master, models, rules = release.load()
        tokens = profiles.select(*PROFILE, explode_outer("segments").alias("token"))
        scores = _compute_scores(points_from_tokens(tokens, master, rules), models)
        scores_with_release = scores.withColumn("release_name", lit(release.name))
        return _store_scores(scores_with_release, release, output_dir)


def train_and_score_newest_day(
    spark: SparkSession,
    log_paths: Paths,
    master_list: Paths,
    metro_names: DataFrame,
    prefix: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and publish a release on all but the latest day's files, then score that day with it."""
    release = Release(spark, prefix)
    release.begin()
    with scratch_scope(spark):
        master = load_master_list(spark, master_list, release.reports_folder)
        rows = load_log_rows(spark, log_paths, release.reports_folder, settings)
        latest_day = rows.agg(F.max("file_day")).first()[0]
        is_latest_day = coalesce(col("file_day") == lit(latest_day), lit(False))
        train_from_parsed_rows(
            rows.filter(~is_latest_day), master, metro_names, release, settings
        )
        master, models, rules = release.load()
        points = build_points(rows.filter(is_latest_day), master, rules)
        return _store_scores(_compute_scores(points, models), release, output_dir)


def daily_scores(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Score the profiles of each ``log_day`` using only that day's rows."""
    scores = score_points(
        build_points(impressions, master, rules, by=["log_day"]), models
    )
    return with_feature_count(scores).select(
        "log_day", *PROFILE, "model_id", "n_features", "score"
    )


def backfill_scores(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    table: DailyTable,
    first_day: date | None = None,
    last_day: date | None = None,
    redo: bool = False,
    days_per_write: int = DAYS_PER_WEEK,
    rules: SegmentRules = SegmentRules(),
    should_stop: Callable[[], bool] | None = None,
) -> list[date]:
    """Backfill `daily_scores` for a date range (all days by default) and return the days scored.

    Days already in `table` are skipped, or overwritten if `redo` is set. Days are written in
    batches, so a failed run loses at most one batch. `should_stop` is called after every write,
    so that a run can stop early to meet a deadline.
    """
    if first_day:
        impressions = impressions.filter(col("log_day") >= first_day)
    if last_day:
        impressions = impressions.filter(col("log_day") <= last_day)
    table.tidy()
    completed_days = set() if redo else set(table.days())
    pending_days = [day for day in log_days(impressions) if day not in completed_days]
    for start in range(0, len(pending_days), days_per_write):
        batch_days = pending_days[start : start + days_per_write]
        rows = impressions.filter(col("log_day").isin(batch_days))
        table.replace_days(daily_scores(rows, master, models, rules), batch_days)
        logger.info("scored %s to %s", batch_days[0], batch_days[-1])
        if should_stop and should_stop():
            return pending_days[: start + days_per_write]
    return pending_days


def export_scores(scores: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/list`` with ``user_tag, score`` as JSON Lines, and read it back.

    Unlike CSV, JSON preserves empty tags, spaces and delimiters without matching reader options.
    """
    tag_scores = scores.select("user_tag", "score")
    export_dir = StoragePath(scores.sparkSession, output_dir) / "list"
    with export_dir.replacement() as staging_dir:
        tag_scores.write.json(staging_dir.uri)
    return scores.sparkSession.read.schema(tag_scores.schema).json(export_dir.uri)


def _score_logs(
    log_paths: Paths,
    release: Release,
    reports_dir: str,
    metro_names: DataFrame | None,
    settings: Settings,
) -> tuple[DataFrame, ModelSet]:
    """Score the visitors in the logs and return the scores with the model set that was used."""
    master, models, rules = release.load()
    rows = load_log_rows(release.spark, log_paths, reports_dir, settings)
    if metro_names is not None:
        report = SnapshotTable(release.spark, f"{reports_dir}/metros")
        metros = find_metros(rows, metro_names, report, settings, models)
        models = models.join(with_national_id(metros), "model_id", "left_semi")
    return _compute_scores(build_points(rows, master, rules), models), ModelSet(
        master, models, rules
    )


def _report_moved_segments(
    release: Release, master: DataFrame, reports_dir: str
) -> None:
    report = SnapshotTable(release.spark, f"{reports_dir}/moved_segments")
    if not report.replace(moved_segments(release.master_list(), master)).isEmpty():
        logger.warning(
            "the master list has moved segments of the release: %s", report.path.uri
        )


def _compute_scores(points: DataFrame, models: DataFrame) -> DataFrame:
    return with_feature_count(score_points(points, models)).select(*SCORE_COLUMNS)


def _store_scores(scores: DataFrame, release: Release, output_dir: str) -> DataFrame:
    return SnapshotTable(release.spark, f"{output_dir}/scores").replace(
        scores, release=release.prefix, has_national_model=release.has_national_model()
    )

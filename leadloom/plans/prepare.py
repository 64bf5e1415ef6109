"""Prepare validated input tables for training and scoring from raw files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leadloom.config import Settings
from leadloom.functions.fields import user_tag
from leadloom.operators.metros import look_up_metros
from leadloom.operators.profiles import (
    build_points_with_source_counts,
    filter_tagged_rows,
    with_profile_keys,
)
from leadloom.sources.logs import ROW_COLUMNS, ROW_PARTITION, ParsedLog, read_log_files
from leadloom.sources.master_list import load_master_list, width_column
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.text_files import Paths

logger = logging.getLogger(__name__)

_MAX_NAMES_IN_WARNING = 20


def load_log_rows(
    spark: SparkSession,
    log_paths: Paths,
    rejects_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the valid rows from raw log files, quarantining invalid lines in `rejects_dir`.

    The files are read once into a scratch table, with ``user_tag`` in place of ``custom_targeting``.
    """
    lines = read_log_files(spark, log_paths, settings.logs.own_headers).lines
    lines = materialize(with_profile_keys(lines).drop("custom_targeting"))
    ParsedLog(lines).set_aside(rejects_dir, settings.logs)
    rows = lines.filter(col("kind") == "row")
    return filter_tagged_rows(rows) if settings.drop_untagged else rows


def ingest_logs(
    spark: SparkSession,
    log_paths: Paths,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite ``<output_dir>/rows`` with the parsed log rows, partitioned by ``file_day``."""
    lines = read_log_files(spark, log_paths, settings.logs.own_headers).lines
    if settings.drop_untagged:
        lines = lines.filter(
            (col("kind") != "row") | (user_tag("custom_targeting") != "")
        )
    table = SnapshotTable(spark, f"{output_dir}/rows")
    with table.draft(lines, ["kind", "file_day"]) as staged:
        ParsedLog(staged.read()).set_aside(f"{output_dir}/rejects", settings.logs)
        table.commit(staged.part(ROW_PARTITION, ROW_COLUMNS))
    return table.read()


def store_features(
    spark: SparkSession,
    log_paths: Paths,
    master_list: Paths,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite ``<output_dir>/points`` with the logs' points and their line and file counts."""
    with scratch_scope(spark):
        master = load_master_list(spark, master_list, f"{output_dir}/rejects")
        rows = load_log_rows(spark, log_paths, f"{output_dir}/rejects", settings)
        points = build_points_with_source_counts(rows, master, settings.segments)
        *point_cols, n_lines, n_files = points.columns
        points = points.select(
            *point_cols, width_column(master).alias("width"), n_lines, n_files
        )
        return SnapshotTable(spark, f"{output_dir}/points").replace(points)


def find_metros(
    log_rows: DataFrame,
    metro_names: DataFrame,
    report: SnapshotTable,
    settings: Settings = Settings(),
    models: DataFrame | None = None,
) -> DataFrame:
    """Look up the major metros in the logs and write each one's ``status`` to `report`.

    The status is ``found``, ``not_in_log``, or ``no_model`` if `models` is given and lacks the metro.
    """
    metros = look_up_metros(log_rows, metro_names, settings.prefer_exact_names)
    status = when(col("metro_id").isNull(), "not_in_log")
    if models is not None:
        status = status.when(col("model_id").isNull(), "no_model")
        model_ids = models.select("model_id")
        metros = metros.join(model_ids, col("metro_id") == col("model_id"), "left")
    metros = report.replace(
        metros.withColumn("status", status.otherwise("found")).drop("model_id")
    )

    fallback_metros = metros.filter(col("status") != "found").select(
        "metro_name", "status"
    )
    if examples := dict(fallback_metros.take(_MAX_NAMES_IN_WARNING)):
        logger.warning(
            "metros left to the national model (%s): %s", report.path.uri, examples
        )
    return metros

"""Model publishing: the final step of every job that creates a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from leadloom.config import SegmentRules
from leadloom.operators.explanations import rank_variables
from leadloom.operators.segments import build_master_and_models
from leadloom.sources.coefficients import (
    get_accepted_weights,
    validate_coefficient_files,
    read_coefficient_files,
    write_coefficient_files,
)
from leadloom.sources.master_list import write_master_list
from leadloom.sources.paths import StoragePath
from leadloom.sources.releases import ModelSet, Release
from leadloom.sources.scratch import scratch_scope
from leadloom.sources.tables import SnapshotTable

# Rank on rounded weights so that floating-point summation order cannot break ties in the report.
_RANKED_DECIMALS = 9


def publish_models(release: Release, model_set: ModelSet) -> None:
    """Save and publish models, overwriting any output an interrupted run left under the prefix.

    The models and master list are read several times, so they should be materialized.

    Raises:
        FileExistsError: if the release is already published.
    """
    release.begin()
    release.save(model_set.models)
    publish_saved_models(release, model_set)


def publish_saved_models(release: Release, model_set: ModelSet) -> None:
    """Write the JSON files, master list and top variables for saved models, then publish."""
    master, models, rules = model_set
    with StoragePath(release.spark, release.json_folder).replacement() as folder:
        write_coefficient_files(models, master, folder.uri)
    with StoragePath(release.spark, release.master_file).replacement() as file:
        write_master_list(master, file.uri)
    top_variables = rank_variables(models, master, decimals=_RANKED_DECIMALS)
    release.report("top_variables").replace(top_variables)
    release.publish(master, rules)


def publish_from_json(
    spark: SparkSession,
    input_path: str,
    prefix: str,
    rules: SegmentRules = SegmentRules(),
) -> Release:
    """Run `publish_coefficients` on the JSON files in a folder or matching a glob pattern."""
    release = Release(spark, prefix)
    publish_coefficients(read_coefficient_files(spark, input_path), release, rules)
    return release


def publish_coefficients(
    files: DataFrame, release: Release, rules: SegmentRules = SegmentRules()
) -> None:
    """Publish externally trained models from JSON coefficient files, preserving their weights.

    The release gets its own master list with one column per key, so no weights are dropped.
    Invalid and superseded files are written to the ``rejected_files`` report with a reason.
    Publishing the same files is idempotent.

    Raises:
        FileExistsError: if the release was already published from different input.
    """
    digest = files.agg(bit_xor(xxhash64("file_name", "json_text"))).first()[0]
    if release.is_published() and release.report("rejected_files").notes() == {
        "digest": digest
    }:
        return
    release.begin()
    with scratch_scope(release.spark):
        validated = _quarantine_invalid_files(
            files, release.reports_folder, digest=digest
        )
        master, models = build_master_and_models(
            validated.filter(col("status") == "accepted")
        )
        publish_models(release, ModelSet(master, models, rules))


def import_coefficients(
    files: DataFrame, master: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite ``<output_path>/weights`` with the JSON files' weights, mapped to `master` columns.

    Invalid and superseded files are written to ``<output_path>/rejected_files`` with a reason.
    """
    with scratch_scope(files.sparkSession):
        weights = get_accepted_weights(
            _quarantine_invalid_files(files, output_path), master
        )
        return SnapshotTable(files.sparkSession, f"{output_path}/weights").replace(
            weights
        )


def _quarantine_invalid_files(
    files: DataFrame, output_path: str, **metadata
) -> DataFrame:
    validated = validate_coefficient_files(files)
    reasons = validated.filter(col("status") != "accepted").select(
        "file_name", col("status").alias("reason")
    )
    rejected_table = SnapshotTable(files.sparkSession, f"{output_path}/rejected_files")
    rejected_table.replace(reasons.join(files, "file_name"), **metadata)
    return validated

"""Scratch tables on the cluster's shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from leadloom.session import option_set
from leadloom.sources.paths import StoragePath

# Deletes shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A task with fewer output partitions than this limit writes them concurrently, avoiding a sort.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 8

_application_folders: dict[tuple[str, str], StoragePath] = {}
_stored: WeakSet[DataFrame] = WeakSet()
_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = _scope.get() or _application_folder(spark)
    return (folder / f"{prefix}-{uuid.uuid4().hex}").uri


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, avoids rescanning the logs in downstream branches, and gives the
    planner accurate size statistics for choosing broadcast joins. A DataFrame that this function
    has already produced is returned unchanged.
    """
    if df in _stored:
        return df
    path = scratch_path(df.sparkSession, "table")
    with option_set(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored.add(materialized)
    return materialized


def materialize_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Like `materialize`, but partition by low-cardinality columns to allow partition pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with (
        option_set(spark, _SHUFFLE_CLEANUP_KEY, "true"),
        option_set(spark, _MAX_FILE_WRITERS_KEY, str(_MAX_FILE_WRITERS)),
    ):
        df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so long-running jobs do not accumulate them."""
    with _application_folder(spark).temporary_folder("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _application_folder(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    key = (sc.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = StoragePath(
            spark, checkpoint_dir
        ).application_folder("leadloom")
    return _application_folders[key]

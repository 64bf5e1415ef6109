"""Spark session helpers for the CLI, tests and notebooks. Any other session works as well."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "4g",
    # Local datasets are small enough that Spark's default minimum sizes leave cores idle.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.buffer.pageSize": "2m",
    # Reduce query planning and setup, which take about as long as execution on small data.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # TCP adds about 40 ms per Python task, and a model fit runs a hundred tasks sequentially.
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower(),
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    local_cores: int | None = None, options: dict | None = None
) -> SparkSession:
    """Build a tuned local session if `local_cores` is set; otherwise defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("leadloom")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_OPTIONS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=options or {}).getOrCreate()


@contextmanager
def option_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session option for actions that run within the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def shuffles_widened(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily scale the initial shuffle partitions by `factor`; AQE coalesces small ones."""
    previous_value = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    base_partitions = int(
        previous_value or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(_INITIAL_PARTITIONS_KEY, factor * base_partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_KEY, previous_value)

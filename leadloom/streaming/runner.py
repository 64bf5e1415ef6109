"""Helpers for starting streaming queries and writing their results to tables.

Each streaming job owns one folder, which contains its ``checkpoint`` and its tables. Restarting a
job on the same folder resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadloom.sources.scratch import scratch_scope
from leadloom.sources.tables import UpsertTable
from leadloom.sources.warehouse import SCHEMAS


def read_impression_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream impressions from Parquet files arriving in `landing_path` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS["impressions"])
    return reader.options(**file_source_options(files_per_batch)).parquet(landing_path)


def file_source_options(files_per_batch: int | None) -> dict:
    """Return file source options that include every file, regardless of modification time."""
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return options | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent.

    `interval` sets a processing-time trigger, such as "5 minutes". By default, the query processes
    all available input and then stops.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


class StreamingUpsertTable:
    """A table with one current row per key, updated from a stream of changed rows."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]) -> None:
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/rows", key)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts each micro-batch of changed rows."""
        return start_foreach_batch(
            changes, lambda df, _: self.table.upsert(df), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

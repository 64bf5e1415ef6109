"""Streaming ingestion of raw log files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadloom.sources.logs import ROW_COLUMNS, ROW_PARTITION, ParsedLog, parse_text
from leadloom.sources.tables import AppendTable
from leadloom.sources.text_files import get_glob_base_folder, read_text_from_uris
from leadloom.streaming.runner import file_source_options, start_foreach_batch

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class LogIngest:
    """Appends each new file's lines to the ``rows`` and ``malformed`` tables exactly once.

    Spark replays an incomplete micro-batch with the same batch id. Each table commits the batch id
    together with its rows, so replayed batches can be detected and skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.rows = AppendTable(spark, f"{folder}/rows")
        self.malformed = AppendTable(spark, f"{folder}/malformed")

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start ingesting from `landing_path`, where files must be placed atomically.

        File names are paths relative to that folder. The stream itself contains only file paths.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.options(**file_source_options(files_per_batch)).load(
            landing_path
        )
        append = partial(self._append, get_glob_base_folder(self.spark, landing_path))
        return start_foreach_batch(
            files.select("_metadata.file_path"), append, self.folder, interval
        )

    def _append(self, root: str, files: DataFrame, batch_id: int) -> None:
        self.malformed.recover()
        self.rows.recover()
        if self.rows.notes().get("batch_id") == batch_id:
            return
        lines = read_text_from_uris(
            self.spark, [row.file_path for row in files.collect()]
        )
        parsed_log = parse_text(lines, own_headers=True, root=root)
        with self.rows.draft(parsed_log.lines, ["kind", "file_day"]) as staged:
            if self.malformed.notes().get("batch_id") != batch_id:
                self.malformed.append(
                    ParsedLog(staged.read()).malformed, batch_id=batch_id
                )
            self.rows.commit(staged.part(ROW_PARTITION, ROW_COLUMNS), batch_id=batch_id)

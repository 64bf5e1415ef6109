"""Incremental, exactly-once loading of raw log files into the archive.

The archive is a Parquet directory partitioned by ``log_day``. It also contains ``_loaded_files``
and ``_rejected_lines``, which are hidden from readers. A load appends to all three in one commit.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    regexp_replace,
    regexp_substr,
    right,
    substring_index,
    when,
)

from leadloom.sources.logs import ROW_PARTITION, parse_text
from leadloom.sources.tables import AppendTable
from leadloom.sources.text_files import Paths, read_text_from_uris, read_text
from leadloom.sources.warehouse import ARCHIVE_SCHEMA

# Archive columns that the models do not require, mapped to their names in the log header.
_EXTRA_FIELDS = {
    "impression_id": "ImpressionId",
    "event_time": "Time",
    "creative_size": "CreativeSize",
    "device": "Device",
}
_LOADED = "_loaded_files/rows"
_REJECTED = "_rejected_lines/rows"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


class Archive:
    """A table of typed rows from all loaded log files. Concurrent loads are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = AppendTable(spark, path)
        self._empty = spark.createDataFrame([], ARCHIVE_SCHEMA)

    def load(self, log_paths: Paths) -> list[str]:
        """Append the files not yet loaded, identified by full path, and return their URIs.

        Each file is parsed with its own header. An interrupted load is completed or retried by the
        next one. Partitions without new rows are left unchanged.
        """
        if any(
            child.name.endswith(".parquet") for child in self._table.path.children()
        ):
            raise FileExistsError(f"{self._table.path.uri} is not divided by log_day")
        self._table.recover()
        new_files = self._not_loaded(read_text(self.spark, log_paths).inputFiles())
        if not new_files:
            return []
        text = read_text_from_uris(self.spark, new_files)
        lines = _cast_to_archive_schema(
            parse_text(text, own_headers=True, root="/", further=_EXTRA_FIELDS).lines
        )
        with self._table.draft(lines, ["kind", "log_day"]) as staged:
            rows = staged.part(ROW_PARTITION, self._empty.columns)
            invalid_lines = (
                staged.read()
                .filter(col("kind") != "row")
                .withColumnRenamed("kind", "reason")
            )
            rejected = invalid_lines.select(
                "file_name", "line_no", "reason", "raw_line"
            )
            rejected.write.parquet((rows.folder / _REJECTED).uri)
            self._as_frame(new_files).coalesce(1).write.parquet(
                (rows.folder / _LOADED).uri
            )
            self._table.commit(rows)
        return new_files

    def read(self) -> DataFrame:
        """Return all rows, with the schema of the ``impressions`` table."""
        if not self._table.path.exists():
            return self._empty
        impressions = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(
            self._table.path.uri
        )
        return impressions.select(*self._empty.columns)

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines as ``file_name, line_no, reason, raw_line``."""
        return self.spark.read.parquet((self._table.path / _REJECTED).uri)

    def _not_loaded(self, uris: list[str]) -> list[str]:
        manifest_path = self._table.path / _LOADED
        if not manifest_path.exists():
            return sorted(uris)
        new_files = self._as_frame(uris).join(
            self.spark.read.parquet(manifest_path.uri), "uri", "anti"
        )
        return sorted(row.uri for row in new_files.collect())

    def _as_frame(self, uris: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"uri": pa.array(uris, pa.string())})
        )


def _cast_to_archive_schema(lines: DataFrame) -> DataFrame:
    """Cast rows to the archive schema, setting ``kind`` to the rejection reason for invalid rows."""
    file_timestamp = regexp_substr(
        substring_index("file_name", "/", -1), lit(r"\d{8}_\d\d")
    )
    day = _try_parse_date(
        regexp_replace(file_timestamp, r"(\d{4})(\d\d)(\d\d).*", "$1-$2-$3")
    )
    time = col("event_time")
    is_valid_time = (
        time.rlike(_TIMESTAMP_PATTERN)
        & _try_parse_date(left(time, lit(10))).isNotNull()
    )
    typed_lines = lines.filter(col("kind") != "header").withColumns(
        {
            "impression_id": regexp_substr("impression_id", lit(r"^\d{1,18}\z")).cast(
                "bigint"
            ),
            "log_day": day,
            "log_hour": right(file_timestamp, lit(2)).cast("int"),
            "event_time": when(
                is_valid_time, concat(time, lit("Z")).try_cast("timestamp")
            ),
        }
    )
    kind = (
        when(col("kind") != "row", col("kind"))
        .when(col("log_day").isNull() | (col("log_hour") > 23), "bad_day_or_hour")
        .when(col("impression_id").isNull(), "bad_impression_id")
        .otherwise("row")
    )
    return typed_lines.withColumn("kind", kind).drop("file_day", "missing_names")


def _try_parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string, returning null if it is not a valid date."""
    return when(~text.startswith("0000"), text.try_cast("date"))

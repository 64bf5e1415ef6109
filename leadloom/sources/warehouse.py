"""Input tables, each stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.master_list import parse_master_entries
from leadloom.sources.releases import ModelSet

SCHEMAS = {
    "impressions": (
        "impression_id BIGINT, log_day DATE, log_hour INT, event_time TIMESTAMP, metro_id STRING,"
        " metro STRING, custom_targeting STRING, audience_segment_ids STRING"
    ),
    "log_lines": "file_name STRING, line_no BIGINT, raw_line STRING",
    "master_lines": "line_no BIGINT, raw_line STRING",
    "major_metros": "metro_name STRING",
    "saved_models": "model_id STRING, weights ARRAY<DOUBLE>",
    "coefficient_files": "file_name STRING, json_text STRING",
}
ARCHIVE_SCHEMA = f"{SCHEMAS['impressions']}, creative_size STRING, device STRING"
"""The full ``impressions`` schema, including columns that no job reads."""


@dataclass(frozen=True)
class Warehouse:
    """A folder of input tables. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    @property
    def impressions(self) -> DataFrame:
        """The log archive: one row per logged ad impression, parsed into fields but not cleaned."""
        return self._read("impressions")

    @property
    def log_lines(self) -> DataFrame:
        """Raw log files, one row per line."""
        return self._read("log_lines")

    @property
    def master_lines(self) -> DataFrame:
        """The manually maintained segment master list, one row per line."""
        return self._read("master_lines")

    @property
    def master(self) -> DataFrame:
        """The valid entries of the master list."""
        return parse_master_entries(self.master_lines)

    @property
    def major_metros(self) -> DataFrame:
        """The names of the metros that get a dedicated model."""
        return self._read("major_metros")

    @property
    def saved_models(self) -> DataFrame:
        """The production models, with one weight per feature index."""
        return self._read("saved_models")

    @property
    def model_set(self) -> ModelSet:
        """The production models together with the master list."""
        return ModelSet(self.master, self.saved_models)

    @property
    def coefficient_files(self) -> DataFrame:
        """The JSON coefficient files of a previous release."""
        return self._read("coefficient_files")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

"""Parse raw ad logs: delimited text whose header defines the delimiter and field order."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    mode,
    nullif,
    size,
    split,
    substring,
    substring_index,
    when,
)

from leadloom.config import LogOptions
from leadloom.functions.fields import file_day, literal_pattern
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.text_files import (
    Paths,
    read_first_line,
    add_line_numbers,
    read_text,
)

logger = logging.getLogger(__name__)

# Fields required by the models, mapping each output column to its name in the log header.
REQUIRED_FIELDS = {
    "metro_id": "MetroId",
    "metro": "Metro",
    "custom_targeting": "CustomTargeting",
    "audience_segment_ids": "AudienceSegmentIds",
}
ROW_COLUMNS = ("file_name", "line_no", "file_day", *REQUIRED_FIELDS)
ROW_PARTITION = "kind=row"
"""Partition directory for valid rows when parsed lines are written partitioned by ``kind``."""

# A header starts with a four-letter name, so the character after it is the delimiter.
_DELIMITER_POSITION = 5
_NEVER_MATCH_PATTERN = "(?!)"


class LogError(ValueError):
    """Raised when a log has parse errors that must stop processing."""


@dataclass(frozen=True)
class ParsedLog:
    """Log lines classified by ``kind``: ``row``, ``header``, ``bad_header`` or ``too_short``."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Valid rows: ``file_name, line_no, file_day`` and the required fields."""
        return self.lines.filter(col("kind") == "row").select(*ROW_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        """Lines that could not be parsed: ``file_name, line_no, reason, raw_line``."""
        return self.lines.filter(~col("kind").isin("row", "header")).select(
            "file_name", "line_no", col("kind").alias("reason"), "raw_line"
        )

    @property
    def bad_headers(self) -> DataFrame:
        """Files parsed with a header that lacks required fields: ``file_name, missing_names``."""
        bad_header_lines = self.lines.filter(
            (col("kind") != "row") & (col("missing_names") != "")
        )
        return bad_header_lines.select("file_name", "missing_names").distinct()

    def set_aside(self, folder: str, options: LogOptions = LogOptions()) -> None:
        """Quarantine parse errors in the ``malformed_log_lines`` and ``bad_headers`` tables.

        This scans the lines twice, so they should be materialized first.

        Raises:
            LogError: after quarantining an error that `options` treats as fatal.
        """
        for name, errors, is_fatal in (
            ("bad_headers", self.bad_headers, options.stop_on_bad_header),
            ("malformed_log_lines", self.malformed, options.stop_on_malformed),
        ):
            table = SnapshotTable(self.lines.sparkSession, f"{folder}/{name}")
            example = table.replace(errors).drop("raw_line").first()
            if example:
                message = (
                    f"{name} set aside in {table.path.uri}, such as {example.asDict()}"
                )
                if is_fatal:
                    raise LogError(message)
                logger.warning(message)


def read_log_files(
    spark: SparkSession, paths: Paths, own_headers: bool = False
) -> ParsedLog:
    """Parse log files using the first file's header, or per-file headers if `own_headers`."""
    return parse_text(read_text(spark, paths), own_headers)


def parse_text(
    raw_lines: DataFrame,
    own_headers: bool,
    root: str | None = None,
    further: Mapping[str, str] | None = None,
) -> ParsedLog:
    """Parse a scan of whole files in a single pass, without materializing it.

    ``file_name`` is the path relative to `root`; ``file_day`` is derived from the basename only.
    `further` maps extra columns to their header names; they are null where a line lacks them.
    """
    fields = {**REQUIRED_FIELDS, **(further or {})}
    build_layout = partial(_build_layout_batch, list(fields.values()))
    if own_headers:
        lines = _parse_lines(add_line_numbers(raw_lines, root, build_layout), fields)
    else:
        lines = add_line_numbers(
            _parse_with_shared_header(raw_lines, read_first_line(raw_lines), fields),
            root,
        )
    basename = substring_index("file_name", "/", -1)
    return ParsedLog(lines.withColumn("file_day", file_day(basename)))


def parse_log_lines(lines: DataFrame, own_headers: bool = False) -> ParsedLog:
    """Parse logs already stored as ``file_name, line_no, raw_line``, without copying them."""
    if own_headers:
        layouts = get_file_layouts(lines).drop("pattern", "n_fields")
        is_header = col("raw_line") == col("header")
        lines_with_layout = lines.join(layouts, "file_name").withColumn(
            "is_header", is_header
        )
        parsed = _parse_lines(lines_with_layout.drop("header"), REQUIRED_FIELDS)
    else:
        parsed = _parse_with_shared_header(
            lines, _read_first_stored_line(lines), REQUIRED_FIELDS
        )
    return ParsedLog(parsed.withColumn("file_day", file_day("file_name")))


def get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per ``file_name``, with its first line parsed by `with_layout`."""
    # Including `mode` makes Spark use hash aggregation over each task's few files; `min_by` alone
    # would force a sort of every line.
    headers = lines.groupBy(col("file_name").alias("group")).agg(
        mode("file_name").alias("file_name"),
        min_by("raw_line", "line_no").alias("header"),
    )
    return materialize(with_layout(headers.drop("group")))


def with_layout(headers: DataFrame) -> DataFrame:
    """Derive the file layout from the ``header`` column.

    Adds ``delimiter`` (null if the header is too short to have one), its split regex ``pattern``,
    ``n_fields``, the ``positions`` of the required fields (1-based, or 0 if missing) and
    ``missing_names``, a comma-separated list of the missing fields.
    """
    delimiter = nullif(substring("header", _DELIMITER_POSITION, 1), lit(""))
    pattern = coalesce(literal_pattern(delimiter), lit(_NEVER_MATCH_PATTERN))
    names = split("header", pattern)
    required = list(REQUIRED_FIELDS.values())
    return headers.withColumns(
        {
            "delimiter": delimiter,
            "pattern": pattern,
            "n_fields": size(names),
            "positions": array(
                *(array_position(names, name).cast("int") for name in required)
            ),
            "missing_names": array_join(array_except(lit(required), names), ","),
        }
    )


def _read_first_stored_line(lines: DataFrame) -> str | None:
    """Return the first file's first line, filtering by name so only that file's text is read."""
    first_file = lines.agg(F.min("file_name")).first()[0]
    first_file_lines = lines.filter(col("file_name") == lit(first_file))
    return first_file_lines.agg(min_by("raw_line", "line_no")).first()[0]


def _parse_header_layout(wanted: list[str], header: str) -> dict:
    """Return the ``delimiter``, ``positions`` and ``missing_names`` of a single header."""
    delimiter = header[_DELIMITER_POSITION - 1 : _DELIMITER_POSITION]
    names = header.split(delimiter) if delimiter else [header]
    return {
        "delimiter": delimiter,
        "positions": [names.index(name) + 1 if name in names else 0 for name in wanted],
        "missing_names": ",".join(
            name for name in REQUIRED_FIELDS.values() if name not in names
        ),
    }


def _build_layout_batch(
    wanted: list[str], header: str, lines: pa.Array
) -> pa.RecordBatch:
    layout = {
        name: pa.repeat(value, len(lines))
        for name, value in _parse_header_layout(wanted, header).items()
    }
    return pa.record_batch({"is_header": pc.equal(lines, header), **layout})


def _parse_with_shared_header(
    lines: DataFrame, header: str | None, fields: dict[str, str]
) -> DataFrame:
    layout = _parse_header_layout(list(fields.values()), header or "")
    lines_with_layout = lines.withColumns(
        {name: lit(value) for name, value in layout.items()}
    )
    return _parse_lines(
        lines_with_layout.withColumn("is_header", col("raw_line") == lit(header)),
        fields,
    )


def _parse_lines(lines_with_layout: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Classify each line and extract `fields`, keeping the raw text only for headers and errors."""
    positions = col("positions").cast("array<int>")
    last_required_position = array_max(F.slice(positions, 1, len(REQUIRED_FIELDS)))
    kind = (
        when(col("is_header"), "header")
        .when(col("missing_names") != "", "bad_header")
        .when(size("fields") < last_required_position, "too_short")
        .otherwise("row")
    )
    # Stop splitting after the last requested field.
    field_values = split(
        "raw_line", literal_pattern(col("delimiter")), array_max(positions) + 1
    )
    return (
        lines_with_layout.withColumn("fields", field_values)
        .withColumn("kind", kind)
        .withColumns(
            {name: get("fields", positions[i] - 1) for i, name in enumerate(fields)}
        )
        .withColumn("raw_line", when(col("kind") != "row", col("raw_line")))
        .drop("is_header", "delimiter", "positions", "fields")
    )

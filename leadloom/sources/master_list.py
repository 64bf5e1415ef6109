"""The segment master list, a manually maintained mapping of segments to model columns and names.

Lines have the format ``column number,segment id,name`` and are split on every comma. Valid lines
become ``column_no, segment_id, segment_name`` *entries*; neither ids nor columns need be unique.
Logs reference an entry by its ``token``, which defaults to the segment id as a decimal string.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    min_by,
    split,
    struct,
    when,
)

from leadloom.functions.fields import parse_padded_int
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.text_files import (
    Paths,
    read_first_line,
    add_line_numbers,
    read_text,
    write_named_files,
)

ENTRY_COLUMNS = ("column_no", "segment_id", "segment_name")
_HEADER = "ColumnNo,SegmentId,SegmentName"


def parse_master_entries(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Parse numbered lines into distinct entries. `header` defaults to the first line."""
    return (
        _classify_lines(lines, header)
        .filter(col("status") == "valid")
        .select(*ENTRY_COLUMNS)
        .distinct()
    )


def rejected_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Return rejected non-header lines with a ``reason`` of ``retired`` or ``malformed``."""
    rejected = _classify_lines(lines, header).filter(
        col("status").isin("retired", "malformed")
    )
    return rejected.select(*lines.columns, col("status").alias("reason"))


def load_master_list(
    spark: SparkSession, paths: Paths, rejects_folder: str
) -> DataFrame:
    """Load the sorted master list entries and write rejected lines to `rejects_folder`."""
    raw_lines = read_text(spark, paths)
    header = read_first_line(raw_lines) or ""
    rejected = rejected_lines(add_line_numbers(raw_lines), header)
    SnapshotTable(spark, f"{rejects_folder}/rejected_master_lines").replace(rejected)
    return materialize(parse_master_entries(raw_lines, header)).orderBy(*ENTRY_COLUMNS)


def with_tokens(master: DataFrame) -> DataFrame:
    """Add a ``token`` column derived from ``segment_id``, unless one already exists."""
    if "token" in master.columns:
        return master
    return master.withColumn("token", col("segment_id").cast("string"))


def write_master_list(master: DataFrame, path: str) -> None:
    """Write entries to a new file with a header, ordered by column number.

    Imported keys that are not plain numeric ids cannot be represented and are omitted.
    """
    folder, file_name = posixpath.split(path)
    header = master.sparkSession.range(1).select(lit(_HEADER).alias("raw_line"))
    body = master.filter(col("segment_id").isNotNull()).select(
        struct(*ENTRY_COLUMNS).alias("line_no"),
        concat_ws(",", *ENTRY_COLUMNS).alias("raw_line"),
    )
    # The header's line_no is null, so it sorts first.
    lines = body.unionByName(header, allowMissingColumns=True)
    write_named_files(lines.withColumn("file_name", lit(file_name)), folder or ".")


def width_column(master: DataFrame) -> Column:
    """Return a scalar subquery for the number of model weights: the max column number, or 0."""
    return _compute_width(master).scalar()


def model_width(master: DataFrame) -> int:
    """Return the number of weights in a model."""
    return _compute_width(master).first()[0]


def _compute_width(master: DataFrame) -> DataFrame:
    return master.agg(coalesce(F.max("column_no"), lit(0)))


def _classify_lines(lines: DataFrame, header: Column | str | None) -> DataFrame:
    if header is None:
        header = lines.agg(min_by("raw_line", "line_no")).scalar()
    column_no, segment_id, segment_name = (
        get(split("raw_line", ","), index) for index in range(3)
    )
    is_valid = (
        (col("column_no") > 0)
        & col("segment_id").isNotNull()
        & segment_name.isNotNull()
    )
    status = (
        when(col("raw_line") == header, "header")
        .when(segment_id.contains("NULL"), "retired")
        .when(is_valid, "valid")
        .otherwise("malformed")
    )
    return lines.withColumns(
        {
            "column_no": parse_padded_int(column_no, 9).cast("int"),
            "segment_id": parse_padded_int(segment_id, 18),
            "segment_name": segment_name,
        }
    ).withColumn("status", status)

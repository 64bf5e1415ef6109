"""Read plain or compressed text files with line numbers, and write them with explicit names."""

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leadloom.sources.paths import StoragePath

Paths = str | Sequence[str]
"""A path or glob pattern, or several given as a list or a comma-separated string."""

_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*\})")
_GLOB_METACHARACTER = re.compile(r"[][{}*?\\]")
_SPLIT_KEY = ["file_path", "split_start"]


def read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as ``file_path, split_start, raw_line`` rows."""
    joined_paths = paths if isinstance(paths, str) else ",".join(paths)
    return _with_file_metadata(
        spark.read.text(_COMMA_OUTSIDE_BRACES.split(joined_paths))
    )


def read_text_from_uris(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Like `read_text`, but for exact file URIs listed by Spark, without glob expansion."""
    escaped_paths = [_GLOB_METACHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
    return _with_file_metadata(spark.read.text(escaped_paths))


def plain_path(uri: str) -> str:
    """Return the percent-decoded path component of a URI reported by Spark."""
    return unquote(urlsplit(uri).path)


def get_common_folder(uris: Sequence[str]) -> str:
    """Return the `plain_path` of the files' deepest common parent folder."""
    return posixpath.commonpath(
        [posixpath.dirname(plain_path(uri)) for uri in uris] or ["/"]
    )


def get_glob_base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the `plain_path` of a folder, or of the folder before a glob's first wildcard."""
    prefix, *rest = _GLOB_METACHARACTER.split(
        plain_path(StoragePath(spark, pattern).qualified)
    )
    return posixpath.dirname(prefix) if rest else prefix


def read_first_line(lines: DataFrame) -> str | None:
    """Return the first line of the first non-empty file by path, without reading later files."""
    for uri in sorted(lines.inputFiles(), key=plain_path):
        file_lines = lines.where(col("file_path").endswith(urlsplit(uri).path))
        if row := file_lines.where(col("split_start") == 0).first():
            return row.raw_line
    return None


def add_line_numbers(
    lines: DataFrame,
    root: str | None = None,
    enrich: Callable[[str, pa.Array], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Replace ``file_path, split_start`` with ``file_name, line_no`` during the scan.

    Gzip files are not splittable, so a single task numbers each file's lines as it reads them.
    Other files may be split across tasks and need an initial pass to count the lines per split.

    Args:
        lines: the output of `read_text`. It may have extra columns but must not be filtered.
        root: the folder that file names are relative to; defaults to the deepest common parent.
        enrich: computes extra columns for a batch, given the file's first line and the batch's lines.
    """
    files = lines.inputFiles()
    root = root or get_common_folder(files)
    all_gzip = all(uri.endswith(".gz") for uri in files)
    offsets = (
        {}
        if all_gzip
        else _compute_split_offsets(lines, with_first_line=enrich is not None)
    )

    def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, offset, header = None, 0, None
        for batch in _slice_at_split_boundaries(batches):
            if (
                batch_split := tuple(batch[name][0].as_py() for name in _SPLIT_KEY)
            ) != split:
                split = batch_split
                offset, header = offsets.get(
                    split, (0, enrich and batch["raw_line"][0].as_py())
                )
            name = posixpath.relpath(plain_path(split[0]), root)
            line_nos = np.arange(offset, offset + len(batch)) + 1
            offset += len(batch)
            parts = [
                pa.record_batch(
                    {"file_name": pa.repeat(name, len(batch)), "line_no": line_nos}
                ),
                batch.drop_columns(_SPLIT_KEY),
                *([enrich(header, batch["raw_line"])] if enrich else []),
            ]
            yield pa.record_batch(
                {key: part[key] for part in parts for key in part.column_names}
            )

    id_fields = StructType().add("file_name", "string").add("line_no", "long")
    extra_fields = (
        from_arrow_schema(enrich("", pa.array([""])).schema) if enrich else []
    )
    return lines.mapInArrow(
        number_lines,
        StructType([*id_fields, *lines.drop(*_SPLIT_KEY).schema, *extra_fields]),
    )


def write_named_files(lines: DataFrame, folder: str, **options) -> None:
    """Write ``file_name, line_no, raw_line`` rows to new files named exactly ``file_name``.

    Files are written to a hidden staging folder and renamed only once they are complete.
    `options`, such as ``compression``, are passed to Spark's text writer.

    Raises:
        FileExistsError: if a file with one of the names already exists in `folder`.
    """
    spark = lines.sparkSession
    target = StoragePath(spark, folder)
    sorted_lines = (
        lines.repartition(spark.sparkContext.defaultParallelism, "file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "raw_line")
    )
    with target.temporary_folder("_drafts") as staging_folder:
        staged_output = staging_folder / "files"
        writer = sorted_lines.write.partitionBy("file_name").option(
            "maxRecordsPerFile", 0
        )
        writer.options(**options).text(staged_output.uri)
        for partition in staged_output.children():
            key, _, name = partition.name.partition("=")
            if key == "file_name":
                (part,) = (
                    file
                    for file in partition.children()
                    if file.name.startswith("part-")
                )
                part.move_to(target / unquote(name))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("raw_line"),
    )


def _compute_split_offsets(
    lines: DataFrame, with_first_line: bool
) -> dict[tuple[str, int], tuple]:
    """Map each split after a file's first to its line offset and the file's first line."""
    line = col("raw_line") if with_first_line else lit("")
    indexed = lines.withColumns({"line": line, "place": monotonically_increasing_id()})
    first_line = when(col("split_start") == 0, min_by("line", "place"))
    splits = indexed.groupBy(*_SPLIT_KEY).agg(count("*"), first_line).collect()
    offsets, state_by_file = {}, {}
    for path, start, n_lines, line in sorted(splits):
        offset, header = state_by_file.get(path, (0, line))
        if offset:
            offsets[path, start] = offset, header
        state_by_file[path] = offset + n_lines, header
    return offsets


def _slice_at_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each contains rows from a single file split."""
    for batch in batches:
        ends = {
            end
            for name in _SPLIT_KEY
            for end in pc.run_end_encode(batch[name]).run_ends.tolist()
        }
        for start, stop in zip([0, *sorted(ends)], sorted(ends)):
            yield batch[start:stop]

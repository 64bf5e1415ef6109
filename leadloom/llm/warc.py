"""Read web archives in the WARC format (ISO 28500)."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from leadloom.llm.corpus import Batches
from leadloom.llm.storage import open_storage

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 1 << 23


def read_warc(spark: SparkSession, pattern: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``(file, record)`` rows of raw record bytes.

    Each task streams one file at a time. Files must be readable by PyArrow; a corrupt file raises
    an error.
    """
    files = spark.read.format("binaryFile").load(pattern).select("_metadata.file_path")
    repartitioned = files.repartition(max(len(files.inputFiles()), 1))
    return repartitioned.mapInArrow(_read_files, "file STRING, record BINARY")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into its WARC fields and its HTTP response, if present.

    The columns are ``record_id, type, url, date, profile, payload_digest, truncated, status,
    headers, payload``. `headers` lists ``(name, value)`` pairs in their original order, and
    `payload` is the raw body with any transfer encoding intact. Missing or unparsable values are
    null.
    """

    def get_field(name: str) -> Column:
        line = regexp_substr("head", lit(rf"\n(?i:{name}):[ \t]*\S[^\r\n]*"))
        return btrim(substr(line, lit(len(name) + 3)), lit(" \t"))

    content_length = coalesce(
        get_field("Content-Length").try_cast("int"), length("body")
    )
    parsed = records.select(_split_message(col("record"))).select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("type"),
        btrim(get_field("WARC-Target-URI"), lit("<>")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        get_field("WARC-Truncated").alias("truncated"),
        _split_message(substring("body", 1, content_length)),
    )
    http_head = col("head")
    status = regexp_extract(http_head, r"^HTTP/[\d.]+ +(\d{3})", 1).try_cast("int")
    is_http = http_head.startswith("HTTP/")
    return parsed.withColumns(
        {
            "status": status,
            "headers": when(is_http, _parse_headers(http_head)),
            "payload": when(is_http, col("body")),
        }
    ).drop("head", "body")


def _split_message(message: Column) -> Column:
    """Split a message at the first blank line into ``head`` (text) and ``body`` (bytes) columns.

    Uses a generator because Spark would re-evaluate a plain expression in every downstream filter.
    """

    def split(raw_message: Column) -> Column:
        head = substring_index(raw_message.cast("string"), _BLANK_LINE, 1)
        body = substr(raw_message, octet_length(head) + (len(_BLANK_LINE) + 1))
        return struct(make_valid_utf8(head).alias("head"), body.alias("body"))

    return inline(transform(array(message), split))


def _parse_headers(head: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    unfolded = regexp_replace(head, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )


def _read_files(batches: Batches) -> Batches:
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        fs, path = open_storage(uri)
        with io.BufferedReader(fs.open_input_stream(path, compression=None)) as raw:
            stream = gzip.open(raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
            for records in _batch_records(_iter_records(stream, uri)):
                yield pa.record_batch({"file": [uri] * len(records), "record": records})


def _iter_records(stream: BinaryIO, uri: str) -> Iterator[bytes]:
    for version_line in filter(bytes.strip, stream):
        lines = [version_line]
        while version_line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        head = b"".join(line.rstrip(b"\r\n") + b"\r\n" for line in lines)
        length_match = _CONTENT_LENGTH.search(head)
        if not length_match:
            raise ValueError(
                f"{uri} holds something else than a WARC record: {head[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{uri} ends within a record")
        yield head + block


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

"""Deduplicate lines across documents to remove boilerplate such as menus and footers.

Only hashes are shuffled. They are range-partitioned by hash, document and line number, so that a
very common line is spread across many tasks and each line's first occurrence sorts first. The
result is one small bitmap per document.
"""

import zlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    posexplode,
    size,
    struct,
    when,
)

from leadloom.llm.corpus import (
    Batches,
    split_text_batches,
    normalize_documents,
    unique_rows,
    texts_as_bytes,
    sanitized_text,
    join_annotations,
)
from leadloom.llm.minimisers import group_start_mask
from leadloom.sources.scratch import materialize

# Raw deflate with the smallest window, which keeps setup cheap for inputs of a few bytes.
_DEFLATE_BITS = -9


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_length: int = 1,
) -> DataFrame:
    """Build a deflate-compressed bitmap of the lines to keep in each document.

    Returns ``(doc_id, n_lines, n_dropped, keep)``, where `keep` is the bitmap.

    Lines are split on line feeds and compared by a 128-bit hash of their *key*: the line trimmed of
    ASCII whitespace, with A-Z lowercased. If a key has at least `min_length` characters and occurs
    in at least `min_documents` documents, all its occurrences are dropped. `keep_first` retains the
    first occurrence in the document with the lowest id. An empty or null text counts as one empty
    line. See `leadloom.llm.corpus` for how duplicate ids and other invalid rows are handled.
    """
    hashed_docs = materialize(
        normalize_documents(docs).mapInArrow(
            partial(_hash_lines, min_length=min_length),
            "doc_id BIGINT, hashes ARRAY<BINARY>",
        )
    )
    lines = hashed_docs.select(
        "doc_id", posexplode("hashes").alias("line", "hash")
    ).dropna()
    dropped_by_doc = _find_lines_to_drop(lines, min_documents, keep_first).groupBy(
        "doc_id"
    )
    return (
        hashed_docs.select("doc_id", size("hashes").cast("bigint").alias("n_lines"))
        .join(dropped_by_doc.agg(collect_list("line").alias("lines")), "doc_id", "left")
        .mapInArrow(
            _to_bitmaps, "doc_id BIGINT, n_lines BIGINT, n_dropped BIGINT, keep BINARY"
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap, preserving all columns.

    The text is unchanged, even if null, when no lines are dropped, and empty when all are dropped.
    """
    edits = bitmaps.filter("n_dropped > 0").select("doc_id", "keep")
    rows = unique_rows(docs).select("doc_id", struct("*").alias("row"))
    annotated = join_annotations(rows, edits).withColumn("text", col("row.text"))
    filtered_text = arrow_udf(_filter_lines, "string")(
        when(isnotnull("keep"), sanitized_text()), "keep"
    )
    text = coalesce(filtered_text, "text")
    return annotated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def encode_bitmap(keep_mask: np.ndarray) -> bytes:
    """Pack one flag per line into bits, most significant bit first, and compress with deflate."""
    compressor = zlib.compressobj(wbits=_DEFLATE_BITS, memLevel=1)
    return compressor.compress(np.packbits(keep_mask)) + compressor.flush()


def decode_bitmap(bitmap: bytes) -> np.ndarray:
    """Decompress a bitmap into flags, zero-padded to a multiple of eight."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, _DEFLATE_BITS), np.uint8)
    )


def _hash_lines(batches: Batches, min_length: int) -> Batches:
    def hash_line(line: bytes) -> bytes | None:
        key = line.strip().lower()
        return xxhash.xxh3_128_digest(key) if len(key.decode()) >= min_length else None

    for batch in split_text_batches(batches):
        hashes = [
            list(map(hash_line, text.split(b"\n"))) for text in texts_as_bytes(batch)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "hashes": pa.array(hashes, pa.list_(pa.binary())),
            }
        )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    sort_keys = ["hash", "doc_id", "line"]
    scanned = materialize(
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _scan_sorted_lines, min_documents=min_documents, keep_first=keep_first
            ),
            "doc_id BIGINT, line INT, open_hash BINARY",
        )
    )
    unresolved = scanned.filter("open_hash IS NOT NULL")
    position = struct("doc_id", "line")
    frequent_hashes = (
        unresolved.groupBy("open_hash")
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min(position).alias("first"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    boundary_duplicates = unresolved.join(materialize(frequent_hashes), "open_hash")
    if keep_first:
        boundary_duplicates = boundary_duplicates.filter(position != col("first"))
    return scanned.filter("open_hash IS NULL").union(
        boundary_duplicates.select(*scanned.columns)
    )


def _scan_sorted_lines(
    batches: Batches, min_documents: int, keep_first: bool
) -> Batches:
    """Yield the lines to drop from each sorted batch, plus unresolved lines with `open_hash` set.

    The first and last hash of a batch may continue in an adjacent batch. Their lines in the first
    `min_documents` documents are left unresolved, which is enough to check the threshold later.
    Their lines in any further documents are always dropped.
    """
    for batch in filter(len, batches):
        group_ids = batch["hash"].dictionary_encode().indices.to_numpy()
        is_first = group_start_mask(group_ids)
        cumulative_docs = np.cumsum(
            group_start_mask(group_ids, batch["doc_id"].to_numpy())
        )
        doc_rank = cumulative_docs - cumulative_docs[is_first][group_ids]
        n_documents = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_first))[group_ids] + 1
        )
        is_unresolved = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
            doc_rank < min_documents
        )
        should_drop = (n_documents >= min_documents) & ~(is_first & keep_first)
        unresolved_hashes = batch["hash"].take(
            pa.array(np.arange(len(batch)), mask=~is_unresolved)
        )
        lines = batch.select(["doc_id", "line"]).append_column(
            "open_hash", unresolved_hashes
        )
        yield lines.filter(is_unresolved | should_drop)


def _to_bitmaps(batches: Batches) -> Batches:
    for batch in batches:
        dropped_lines = [
            line_indices or [] for line_indices in batch["lines"].to_pylist()
        ]
        bitmaps = []
        for n_lines, line_indices in zip(batch["n_lines"].to_pylist(), dropped_lines):
            keep_mask = np.ones(n_lines, bool)
            keep_mask[line_indices] = False
            bitmaps.append(encode_bitmap(keep_mask))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": batch["n_lines"],
                "n_dropped": pa.array(map(len, dropped_lines), pa.int64()),
                "keep": pa.array(bitmaps, pa.binary()),
            }
        )


def _filter_lines(whole: pa.Array, bitmaps: pa.Array) -> pa.Array:
    filtered_texts = (
        bitmap
        and b"\n".join(compress(text.as_py().split(b"\n"), decode_bitmap(bitmap)))
        for text, bitmap in zip(whole.cast(pa.large_binary()), bitmaps.to_pylist())
    )
    return pa.array(filtered_texts, pa.string())

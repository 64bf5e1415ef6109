"""The corpus input contract, and helpers for normalizing, joining and batching documents.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators with
per-document output read it through `normalize_documents`, so they handle edge cases consistently:

- rows with a null ``doc_id`` cannot be referenced and are dropped;
- rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text;
- null text becomes the empty string, and invalid UTF-8 bytes become U+FFFD;
- other columns are ignored, regardless of their names;
- texts are never split, however long, so each one must fit in a task's memory;
- an empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)

from leadloom.sources.scratch import materialize

WHITE_SPACE = b" \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Sized so that array operations on a block of text stay within the CPU cache.
BLOCK_BYTES = 1 << 17
# A hash table of this many ids takes about 100 MB.
_MAX_BROADCAST_IDS = 2_000_000

Batches = Iterator[pa.RecordBatch]


def normalize_documents(docs: DataFrame, **extra: Column) -> DataFrame:
    """Return ``(doc_id, text)`` and the `extra` columns, normalized per the module docstring."""
    projected_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *(column.alias(name) for name, column in extra.items()),
    )
    return unique_rows(projected_df)


def find_duplicate_keys(frame: DataFrame, key: str) -> DataFrame:
    """Return a materialized DataFrame of the non-null `key` values that occur more than once."""
    return materialize(
        frame.groupBy(key).count().filter(col("count") > 1).select(key).dropna()
    )


def unique_rows(
    frame: DataFrame,
    key: str = "doc_id",
    rank: str = "text",
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `rank`; other columns break ties.

    Rows with a null key are dropped, and only rows with duplicate keys are shuffled. Pass the
    result of `find_duplicate_keys` as `repeated` to avoid recomputing it.
    """
    frame = frame.filter(col(key).isNotNull())
    repeated = find_duplicate_keys(frame, key) if repeated is None else repeated
    if repeated.isEmpty():
        return frame
    row = struct("*")
    top_ranked_df = (
        frame.join(repeated, key, "semi")
        .select(key, row.alias("row"), struct(rank, to_json(row)).alias("rank"))
        .groupBy(key)
        .agg(max_by("row", "rank").alias("row"))
    )
    deduped_df = frame.join(repeated, key, "anti").unionByName(
        top_ranked_df.select("row.*")
    )
    return _select_columns_like(deduped_df, frame)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Attach small per-document annotations with a shuffle hash join, to avoid sorting the text.

    Annotations grow with the corpus and are many times larger in memory than on disk, so they are
    never broadcast. Several such joins in one plan share a single shuffle of the documents.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def prepare_hash_join_side(frame: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Materialize narrow rows; hint broadcast up to `max_broadcast_rows`, else shuffle hash."""
    build_df = materialize(frame)
    return build_df.hint(
        "broadcast" if build_df.count() <= max_broadcast_rows else "shuffle_hash"
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ids are not in `excluded_df`, with all columns."""
    excluded_ids = prepare_hash_join_side(
        excluded_df.select("doc_id"), _MAX_BROADCAST_IDS
    )
    return _select_columns_like(
        unique_rows(docs).join(excluded_ids, "doc_id", "anti"), docs
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with null replaced by the empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries into blocks with about `block_bytes` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        block_ids = (np.cumsum(sizes) - sizes) // block_bytes
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]


def texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """Return a batch's ``text`` column as a list of byte strings."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def _select_columns_like(frame: DataFrame, reference_df: DataFrame) -> DataFrame:
    return frame.select(
        *(f"`{name.replace('`', '``')}`" for name in reference_df.columns)
    )

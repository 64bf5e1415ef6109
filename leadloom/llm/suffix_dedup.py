"""Remove later occurrences of repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A corpus-wide BWT would need one shuffle per byte of the match length. Instead, the corpus is first
partitioned, without losing any match, into buckets that a task can merge in memory. Each window is
routed by its minimiser's partition key, ``home``, which co-locates all its occurrences. Adjacent
windows of a duplicated passage share a partition key and are shuffled as one piece.

Within a bucket, pieces are assigned to shards round-robin, each shard's BWT is computed separately,
and the BWTs are merged by interleave refinement. Adjacent suffixes with a long enough common prefix
form intervals of duplicates, and the earliest suffix in each interval is the occurrence to keep.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    ceil,
    col,
    floor,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from leadloom.llm import bwt
from leadloom.llm.corpus import (
    Batches,
    let,
    normalize_documents,
    texts_as_bytes,
    join_annotations,
)
from leadloom.llm.repeats import (
    MAX_RUN_LENGTH,
    rebatch_by_bucket,
    find_candidate_runs,
    covered_spans,
    to_document_spans,
    window_positions,
    window_spans,
)
from leadloom.llm.spans import merge_spans, null_to_empty_spans
from leadloom.sources.scratch import materialize

_SHARDS = 4
_MERGE_BYTES = 1 << 15


def remove_repeated_bytes(
    docs_df: DataFrame,
    length: int = 100,
    ngram_size: int = 32,
    max_bucket_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset; substrings never span documents.
    Returns ``(doc_id, n_bytes, removed, kept, text)``: the removed spans of the UTF-8 text, the
    remaining bytes, and those bytes decoded as text, with U+FFFD where a removal split a character.
    Texts shorter than `length` are unchanged. Null texts, duplicate ids and other edge cases are
    handled as described in `leadloom.llm.corpus`.

    `ngram_size` is the minimiser length in bytes. A bucket larger than `max_bucket_bytes` is split
    into salted buckets that are merged separately, and their earliest occurrences are then
    compared. Neither parameter affects the result.
    """
    corpus_df = normalize_documents(docs_df).withColumn(
        "text", col("text").cast("binary")
    )
    segment_idx = floor(col("start") / MAX_RUN_LENGTH)
    partition_key = F.min(F.hash("doc_id", segment_idx)).alias("home")
    runs_df = find_candidate_runs(
        corpus_df, _byte_units, length, ngram_size, partition_key
    )
    candidates_df = materialize(
        merge_spans(runs_df.withColumn("stretch", segment_idx), "home", "stretch")
    )

    pieces_df = _extract_pieces(
        join_annotations(corpus_df, candidates_df, "inner"), length
    )
    first_windows_df = materialize(
        _assign_buckets(
            materialize(_keep_earliest(pieces_df, "home")), max_bucket_bytes
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_first_windows, length=length),
            "doc_id BIGINT, start INT, stop INT, text BINARY",
        )
    )
    retained_df = first_windows_df.filter("text IS NULL").drop("text")
    retained_df = retained_df.unionByName(
        _deduplicate_across_salts(first_windows_df.filter("text IS NOT NULL"), length)
    )
    removed_df = covered_spans(
        candidates_df.select("doc_id", inline("spans")), retained_df, length
    )

    annotated_df = join_annotations(corpus_df, removed_df).withColumn(
        "removed", null_to_empty_spans("spans")
    )
    return annotated_df.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        "removed",
        let(col("text"), partial(_remove_spans, spans=col("removed"))).alias("kept"),
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _byte_units(block_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(block_texts), np.uint8), np.cumsum(
        [0, *map(len, block_texts)]
    )


def _extract_pieces(annotated_df: DataFrame, length: int) -> DataFrame:
    def extract_piece(text: Column, span: Column) -> Column:
        content = substring(text, span.start + 1, span.stop - span.start + (length - 1))
        return struct(
            span.home.alias("home"), span.start.alias("start"), content.alias("text")
        )

    pieces = let(
        col("text"),
        lambda text: F.transform("spans", lambda span: extract_piece(text, span)),
    )
    return annotated_df.select("doc_id", inline(pieces))


def _keep_earliest(pieces_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate pieces, keeping the earliest, as only it can contain a first occurrence."""
    earliest_position = F.min(struct("doc_id", "start")).alias("place")
    return (
        pieces_df.groupBy(*keys, "text")
        .agg(earliest_position)
        .select(*keys, "text", "place.*")
    )


def _assign_buckets(pieces_df: DataFrame, max_bucket_bytes: int) -> DataFrame:
    """Bucket by ``home``, salting oversized keys into buckets of about a quarter of the limit."""
    n_salts = ceil(4 * F.sum(F.length("text")) / max_bucket_bytes).alias("n_parts")
    hot_keys_df = materialize(
        pieces_df.groupBy("home").agg(n_salts).filter("n_parts > 4")
    )
    return pieces_df.join(hot_keys_df, "home", "left").select(
        xxhash64("home", pmod(xxhash64("doc_id", "start"), "n_parts")).alias("bucket"),
        col("n_parts").isNotNull().alias("is_part"),
        "doc_id",
        "start",
        "text",
    )


def _find_first_windows(batches: Batches, length: int) -> Batches:
    """Yield each bucket's spans of first-occurrence windows, with their bytes if it is salted."""
    for block in rebatch_by_bucket(batches, _MERGE_BYTES):
        pieces = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        contents, is_salted = texts_as_bytes(pieces), pieces["is_part"].to_pylist()
        sizes = pc.binary_length(pieces["text"]).to_numpy() + 1
        piece_idx, offsets = window_positions(sizes - length)
        is_first = _is_first_occurrence(contents, sizes, length)[
            (np.cumsum(sizes) - sizes)[piece_idx] + offsets
        ]
        spans = window_spans(piece_idx[is_first], offsets[is_first])
        unresolved_bytes = [
            contents[i][start : stop + length - 1] if is_salted[i] else None
            for i, start, stop in zip(*spans)
        ]
        doc_spans = to_document_spans(pieces, *spans)
        yield doc_spans.append_column("text", pa.array(unresolved_bytes, pa.binary()))


def _is_first_occurrence(
    contents: list[bytes], sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose `length`-byte prefix starts no earlier suffix."""
    # Byte 255 never occurs in UTF-8, and adding 1 wraps it to the terminator symbol 0.
    symbols = np.frombuffer(b"\xff".join([*contents, b""]), np.uint8) + np.uint8(1)
    shard_ids = np.repeat(np.arange(len(sizes)) % _SHARDS, sizes)
    transforms, suffix_positions = [], []
    for shard in range(min(_SHARDS, len(sizes))):
        shard_positions = np.flatnonzero(shard_ids == shard)
        transform, suffixes = bwt.compute_bwt(symbols[shard_positions])
        transforms.append(transform)
        suffix_positions.append(shard_positions[suffixes])

    merged = bwt.merge_bwts(transforms, length)
    interval_starts = np.flatnonzero(merged.common_prefix < length)
    is_first = np.zeros(len(symbols), bool)
    is_first[
        np.minimum.reduceat(
            np.concatenate(suffix_positions)[merged.rows], interval_starts
        )
    ] = True
    return is_first


def _deduplicate_across_salts(spans: DataFrame, length: int) -> DataFrame:
    """Reduce the first occurrences from each salted bucket to the earliest one per window."""
    offsets = sequence(lit(1), col("stop") - col("start"))
    windows = let(
        col("text"),
        lambda text: F.transform(offsets, lambda pos: substring(text, pos, length)),
    )
    windows_df = spans.select(
        "doc_id", "start", posexplode(windows).alias("offset", "text")
    )
    earliest_df = _keep_earliest(
        windows_df.withColumn("start", col("start") + col("offset"))
    )
    return earliest_df.select("doc_id", "start", (col("start") + 1).alias("stop"))


def _remove_spans(text: Column, spans: Column) -> Column:
    keep_starts = array_prepend(spans.stop, 0)
    keep_stops = array_append(spans.start, F.length(text))
    # array_join only accepts strings; casting to string and back preserves the bytes.
    parts = zip_with(
        keep_starts,
        keep_stops,
        lambda a, b: substring(text, a + 1, b - a).cast("string"),
    )
    return array_join(parts, "").cast("binary")

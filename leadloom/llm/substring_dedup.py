"""Remove every occurrence of repeated word sequences using super-k-mer partitioning.

Consecutive windows with the same minimiser overlap almost entirely, so they are packed into one
string, a *super-k-mer*, and shuffled to that minimiser's bucket. This co-locates all occurrences of
a window, which are then counted by sorting on their words rather than on hashes. Buckets emit only
the unique windows. Each of those has a single position, so identical strings can be deduplicated
during the shuffle without joining back to their sources.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadloom.llm.corpus import (
    WHITE_SPACE,
    Batches,
    let,
    split_text_batches,
    normalize_documents,
    texts_as_bytes,
    join_annotations,
)
from leadloom.llm.minimisers import Words, build_translation_table
from leadloom.llm.repeats import (
    rebatch_by_bucket,
    find_candidate_runs,
    covered_spans,
    to_document_spans,
    window_positions,
    window_spans,
)
from leadloom.llm.spans import null_to_empty_spans
from leadloom.sources.scratch import materialize

_SPACES = build_translation_table(WHITE_SPACE)


def remove_repeated_words(
    docs_df: DataFrame,
    window: int = 35,
    ngram_size: int = 10,
    hot_key_threshold: int = 500,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Returns ``(doc_id, n_words, removed, text)``: the removed spans as word indices, and the
    remaining text with its whitespace preserved. Repeats within a document count, no occurrence
    is kept, and documents with fewer than `window` words are unchanged. Null texts, duplicate ids
    and other edge cases are handled as described in `leadloom.llm.corpus`.

    `ngram_size` is the minimiser length in words. If a minimiser is selected at more than
    `hot_key_threshold` positions, its windows are hash-partitioned individually instead of sharing
    one bucket. Neither parameter affects the result.
    """
    corpus_df = normalize_documents(docs_df)
    runs_df = find_candidate_runs(corpus_df, _word_units, window, ngram_size)
    bucket = when(col("n_places") <= hot_key_threshold, col("key")).alias("bucket")
    candidates_df = materialize(
        runs_df.groupBy("doc_id").agg(
            collect_list(struct("start", "stop", bucket)).alias("runs")
        )
    )

    def build_pieces(is_hot_key: bool) -> DataFrame:
        matching_runs = F.filter("runs", lambda run: run.bucket.isNull() == is_hot_key)
        selected_df = candidates_df.withColumn("runs", matching_runs).filter(
            size("runs") > 0
        )
        packed_df = join_annotations(corpus_df, selected_df, "inner").mapInArrow(
            partial(_pack_runs, window=window),
            "bucket BIGINT, text STRING, doc_id BIGINT, start INT",
        )
        return _deduplicate_pieces(packed_df.withColumn("copies", lit(1)))

    unique_df = (
        build_pieces(is_hot_key=False)
        .unionByName(
            _deduplicate_pieces(_explode_windows(build_pieces(is_hot_key=True), window))
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_unique_windows, window=window),
            "doc_id BIGINT, start INT, stop INT",
        )
    )
    removed_df = covered_spans(
        candidates_df.select("doc_id", inline("runs")), unique_df, window
    )
    annotated_df = join_annotations(corpus_df, removed_df).withColumn(
        "spans", null_to_empty_spans("spans")
    )
    spans_type = annotated_df.schema["spans"].dataType.simpleString()
    return annotated_df.mapInArrow(
        _remove_spans,
        f"doc_id BIGINT, n_words BIGINT, removed {spans_type}, text STRING",
    )


def _word_units(block_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(block_texts, _SPACES)
    return words.hashes(), words.offsets


def _pack_runs(batches: Batches, window: int) -> Batches:
    for block in split_text_batches(batches):
        words = [text.split() for text in texts_as_bytes(block)]
        runs = block["runs"].flatten()
        row_idx = np.repeat(np.arange(len(block)), block["runs"].value_lengths())
        starts = runs.field("start")
        stops = runs.field("stop").to_numpy() + (window - 1)
        bounds = zip(row_idx.tolist(), starts.to_numpy().tolist(), stops.tolist())
        packed = [b" ".join(words[i][start:stop]) for i, start, stop in bounds]
        yield pa.record_batch(
            {
                "bucket": runs.field("bucket"),
                "text": pa.array(packed, pa.string()),
                "doc_id": block["doc_id"].take(row_idx),
                "start": starts,
            }
        )


def _deduplicate_pieces(pieces_df: DataFrame) -> DataFrame:
    """Deduplicate packed strings. ``doc_id`` and ``start`` are valid only if ``copies`` is 1."""
    return pieces_df.groupBy("bucket", "text").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )


def _explode_windows(pieces_df: DataFrame, window: int) -> DataFrame:
    """Explode pieces into one row per window, bucketed by the window's hash."""
    windows = let(
        split("text", " "),
        lambda words: transform(
            sequence(lit(1), size(words) - (window - 1)),
            lambda start: array_join(F.slice(words, start, window), " "),
        ),
    )
    return (
        pieces_df.select(
            "doc_id", "start", "copies", posexplode(windows).alias("offset", "text")
        )
        .withColumns(
            {"bucket": xxhash64("text"), "start": col("start") + col("offset")}
        )
        .drop("offset")
    )


def _find_unique_windows(batches: Batches, window: int) -> Batches:
    for pieces in rebatch_by_bucket(batches):
        words = pc.split_pattern(pieces["text"], " ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        piece_idx, offsets = window_positions(
            words.value_lengths().to_numpy() - (window - 1)
        )
        windows = sliding_window_view(word_ids, window)[
            words.offsets.to_numpy()[piece_idx] + offsets
        ]
        sort_keys = windows.view(f"V{window * word_ids.itemsize}").ravel()
        window_ids = np.unique(sort_keys, return_inverse=True)[1]
        is_unique = (
            np.bincount(window_ids, pieces["copies"].to_numpy()[piece_idx])[window_ids]
            == 1
        )
        yield to_document_spans(
            pieces, *window_spans(piece_idx[is_unique], offsets[is_unique])
        )


def _remove_spans(batches: Batches) -> Batches:
    for block in split_text_batches(batches):
        block_texts = texts_as_bytes(block)
        words = Words(block_texts, _SPACES)
        cleaned_texts = []
        for row_idx, (text, spans) in enumerate(
            zip(block_texts, block["spans"].to_pylist())
        ):
            word_offset, byte_offset = words.offsets[row_idx], words.origins[row_idx]
            span_starts = [
                words.starts[word_offset + span["start"]] - byte_offset
                for span in spans
            ]
            span_stops = [
                words.stops[word_offset + span["stop"] - 1] - byte_offset
                for span in spans
            ]
            cleaned_texts.append(
                b"".join(
                    text[a:b] for a, b in zip([0, *span_stops], [*span_starts, None])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.offsets),
                "removed": block["spans"],
                "text": pa.array(cleaned_texts, pa.string()),
            }
        )

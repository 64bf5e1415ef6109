"""Find candidate duplicate windows in a corpus, so that only those need to be shuffled.

Identical windows have the same minimiser. A window whose minimiser is selected at only one position
in the corpus is therefore unique, which rules out most of a corpus using hashes alone. Hash
collisions only add false-positive candidates.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadloom.llm.corpus import BLOCK_BYTES, Batches, split_text_batches, texts_as_bytes
from leadloom.llm.hot_keys import join_salted
from leadloom.llm.minimisers import group_start_mask, validate_window, minimiser_runs
from leadloom.llm.spans import merge_spans, subtract_spans
from leadloom.sources.scratch import materialize

# Runs are merged only within segments of this many windows, which bounds the size of a text piece.
MAX_RUN_LENGTH = 4096

UnitExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def find_candidate_runs(
    corpus_df: DataFrame,
    extract_units: UnitExtractor,
    window: int,
    ngram_size: int,
    *extra_aggs: Column
) -> DataFrame:
    """Return the runs of windows whose minimiser is selected at more than one position.

    Rows are ``(key, doc_id, start, stop, n_places)`` plus `extra_aggs`, aggregated per minimiser.
    `extract_units` converts texts to one array of unsigned units and each text's start offset.
    Counts are pre-aggregated map-side, and hot minimisers are salted when joined back to the runs.
    """
    validate_window(window, ngram_size)

    def extract_runs(batches: Batches) -> Batches:
        for block in split_text_batches(batches):
            runs = minimiser_runs(
                *extract_units(texts_as_bytes(block)), window, ngram_size
            )
            group_starts = np.flatnonzero(
                group_start_mask(runs.text, runs.key, runs.start // MAX_RUN_LENGTH)
            )
            n_positions = np.diff(group_starts, append=len(runs.key))
            yield pa.record_batch(
                {
                    "key": runs.key[group_starts],
                    "doc_id": block["doc_id"].take(runs.text[group_starts]),
                    "start": runs.start[group_starts].astype(np.int32),
                    "stop": runs.stop[group_starts + n_positions - 1].astype(np.int32),
                    "n_places": n_positions,
                }
            )

    schema = "key BIGINT, doc_id BIGINT, start INT, stop INT, n_places BIGINT"
    runs_df = corpus_df.mapInArrow(extract_runs, schema)
    key_stats_df = runs_df.groupBy("key").agg(
        F.sum("n_places").alias("n_places"), *extra_aggs
    )
    repeated_keys_df = materialize(key_stats_df.filter("n_places > 1"))
    counts_df = repeated_keys_df.select("key", "n_places")
    return join_salted(
        runs_df.drop("n_places"),
        repeated_keys_df,
        "key",
        ["doc_id", "start"],
        counts=counts_df,
    )


def covered_spans(
    candidates_df: DataFrame, excluded_df: DataFrame, window: int
) -> DataFrame:
    """Return ``(doc_id, spans)`` of the units covered by candidate windows not in `excluded_df`."""
    repeated_df = subtract_spans(candidates_df, excluded_df)
    return merge_spans(repeated_df.withColumn("stop", col("stop") + (window - 1)))


def rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Rebatch rows sorted by ``bucket`` into small blocks without splitting any bucket."""
    pending = []
    for block in split_text_batches(batches, block_bytes):
        block = pa.concat_batches([*pending, block])
        buckets = block["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [block[last_bucket_start:]]
        if last_bucket_start:
            yield block[:last_bucket_start]
    yield from pending


def window_positions(n_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's piece index and offset in that piece, given window counts per piece."""
    piece_idx = np.repeat(np.arange(len(n_windows)), n_windows)
    return (
        piece_idx,
        np.arange(len(piece_idx)) - (np.cumsum(n_windows) - n_windows)[piece_idx],
    )


def window_spans(piece_idx: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge consecutive windows into ``(piece_idx, start, stop)``, inverting `window_positions`."""
    run_starts = np.flatnonzero(
        group_start_mask(piece_idx, offsets - np.arange(len(offsets)))
    )
    return (
        piece_idx[run_starts],
        offsets[run_starts],
        offsets[run_starts] + np.diff(run_starts, append=len(offsets)),
    )


def to_document_spans(
    pieces: pa.RecordBatch, piece_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Convert piece-relative spans to spans in the pieces' source documents."""
    piece_starts = pieces["start"].to_numpy()[piece_idx]
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "start": (piece_starts + starts).astype(np.int32),
            "stop": (piece_starts + stops).astype(np.int32),
        }
    )

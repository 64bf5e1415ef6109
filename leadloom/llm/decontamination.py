"""Detect benchmark passages in training documents using winnowing.

For every window of words, both sides select the n-gram with the minimum hash. Identical windows
select the same n-gram, so joining on these *fingerprints* finds every shared window. Each
fingerprint includes a few words of context; a candidate match is extended over them in both
directions and counts if it covers a full window. Matches are verified on words rather than hashes,
and full documents are never shuffled.

A common phrase produces a hot fingerprint shared by many benchmark items. Hot fingerprints are
joined per window, so that a document containing the phrase does not fan out to all of those items.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.llm.corpus import (
    Batches,
    split_text_batches,
    normalize_documents,
    texts_as_bytes,
    sanitized_text,
    exclude_documents,
)
from leadloom.llm.hot_keys import join_salted
from leadloom.llm.minimisers import (
    MinimiserRuns,
    Words,
    build_translation_table,
    validate_window,
    minimiser_runs,
)
from leadloom.llm.spans import merge_spans, null_to_empty_spans, total_length
from leadloom.sources.scratch import materialize

_WORD_BYTES = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_case=True
)
_FINGERPRINT = pa.struct(
    {
        "key": pa.int64(),
        "window": pa.int32(),
        "place": pa.int32(),
        "backward": pa.list_(pa.binary()),
        "forward": pa.list_(pa.binary()),
    }
)
_ITEMS = pa.schema({"item_id": pa.string(), "fingerprints": pa.list_(_FINGERPRINT)})
_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "fingerprints": pa.list_(_FINGERPRINT),
    }
)
# Cap the bitmap filter at this many 64-bit cells (16 MB), regardless of benchmark size.
_MOST_SIEVE_CELLS = 1 << 21
# A fingerprint with more distinct contexts than this in the benchmark is treated as a hot key.
_MOST_CONTEXTS = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``(item_id, text)`` rows.

    Returns ``(doc_id, n_words, hits, n_hit, item_ids, contaminated)``.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. `hits` holds
    the word index spans that match any `window` consecutive words of an item, or the entire item
    if it is shorter. A document is contaminated if it has hits and they cover at least
    `min_percent` percent of its words.

    Null texts have no words. Benchmark rows with the same id form one item, and a null id is
    treated as an empty string. See `leadloom.llm.corpus` for how `docs` is normalized.
    """
    validate_window(window, _gram_size(window))
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    winnowed_items = benchmark.select(
        item_id, sanitized_text().alias("text")
    ).mapInArrow(partial(_winnow_items, window=window), from_arrow_schema(_ITEMS))
    test_fingerprints = materialize(
        winnowed_items.select("item_id", inline("fingerprints"))
    )
    windows = [
        row.window for row in test_fingerprints.select("window").distinct().collect()
    ]
    bitmap_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(test_fingerprints)
    )
    winnowed_docs = materialize(
        normalize_documents(docs).mapInArrow(
            partial(_winnow_documents, windows=windows, sieve=bitmap_filter),
            from_arrow_schema(_DOCUMENTS),
        )
    )

    hits = materialize(
        _extend(
            winnowed_docs.select("doc_id", inline("fingerprints")), test_fingerprints
        )
    )
    items_by_doc = hits.select("doc_id", explode("item_ids").alias("item_id")).groupBy(
        "doc_id"
    )
    n_hit = col("n_hit")
    return (
        winnowed_docs.join(merge_spans(hits), "doc_id", "left")
        .join(
            items_by_doc.agg(collect_set("item_id").alias("item_ids")), "doc_id", "left"
        )
        .withColumn("hits", null_to_empty_spans("spans"))
        .select(
            "doc_id",
            "n_words",
            "hits",
            total_length("hits").alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window, min_percent)
    return exclude_documents(docs, contamination.where("contaminated"))


def _gram_size(window: int) -> int:
    """Return the n-gram size: three fifths of the window, rounded up.

    This makes chance matches rare while still selecting few fingerprints.
    """
    return -(-3 * window // 5)


def _build_bitmap_filter(tests: DataFrame) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints so tasks can skip those that cannot match."""
    n_cells = min(1 << (16 * tests.count()).bit_length(), _MOST_SIEVE_CELLS)
    cell = shiftright("key", 6).bitwiseAND(n_cells - 1).alias("cell")
    bits = bit_or(expr("shiftleft(1L, int(key & 63))")).alias("bits")
    nonzero_cells = tests.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _winnow_items(batches: Batches, window: int) -> Batches:
    for batch in split_text_batches(batches):
        words = Words(texts_as_bytes(batch), _WORD_BYTES)
        hashes = words.hashes()
        item_windows = np.minimum(np.diff(words.offsets), window)
        fingerprints = [[] for _ in range(len(batch))]
        for size in set(item_windows.tolist()) - {0}:
            runs = minimiser_runs(hashes, words.offsets, size, _gram_size(size))
            for row, fingerprint in _fingerprints_with_context(
                words, runs, size, item_windows[runs.text] == size
            ):
                fingerprints[row].append(fingerprint)
        yield pa.record_batch([batch["item_id"], fingerprints], _ITEMS)


def _winnow_documents(
    batches: Batches, windows: list[int], sieve: Broadcast
) -> Batches:
    bitmap = sieve.value
    for batch in split_text_batches(batches):
        words = Words(texts_as_bytes(batch), _WORD_BYTES)
        hashes = words.hashes()
        fingerprints = [[] for _ in range(len(batch))]
        for size in windows:
            runs = minimiser_runs(hashes, words.offsets, size, _gram_size(size))
            is_candidate = (
                bitmap[(runs.key >> 6) & (len(bitmap) - 1)] >> (runs.key & 63) & 1 == 1
            )
            for row, fingerprint in _fingerprints_with_context(
                words, runs, size, is_candidate
            ):
                fingerprints[row].append(fingerprint)
        yield pa.record_batch(
            [batch["doc_id"], np.diff(words.offsets), fingerprints], _DOCUMENTS
        )


def _fingerprints_with_context(
    words: Words, runs: MinimiserRuns, window: int, mask: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(row, fingerprint)`` for each run selected by `mask`.

    Each fingerprint includes the words of every window that can contain its n-gram.
    """
    for row, position, key in zip(runs.text[mask], runs.place[mask], runs.key[mask]):
        text_start, text_end = words.offsets[row : row + 2]
        gram_start = text_start + position
        backward = words.between(
            max(text_start, gram_start - window + _gram_size(window)), gram_start
        )[::-1]
        yield row, (
            key,
            window,
            position,
            backward,
            words.between(gram_start, min(text_end, gram_start + window)),
        )


def _extend(training: DataFrame, tests: DataFrame) -> DataFrame:
    """Extend fingerprint matches word by word and return the spans at least one window long."""

    def match_length(direction: str) -> Column:
        matches = zip_with(direction, f"test.{direction}", lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(matches, False), False).cast("int") - 1

    context_counts = tests.groupBy("key").agg(
        count_distinct("backward", "forward").alias("n")
    )
    hot_keys = materialize(
        context_counts.where(col("n") > _MOST_CONTEXTS).select("key")
    )
    contexts = materialize(
        _split_hot_fingerprints(tests, hot_keys, "item_id")
        .groupBy("key", "window", "backward", "forward")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    test_context = struct("window", "backward", "forward").alias("test")
    training = _split_hot_fingerprints(training, hot_keys, "doc_id")
    return (
        join_salted(
            training,
            contexts.select("key", test_context, "item_ids"),
            "key",
            ["doc_id", "place"],
        )
        .where("window = test.window")
        .withColumn("start", col("place") - match_length("backward"))
        .withColumn("stop", col("place") + match_length("forward"))
        .where(col("stop") - col("start") >= col("window"))
        .select("doc_id", "start", "stop", "item_ids")
    )


def _split_hot_fingerprints(
    fingerprints: DataFrame, hot_keys: DataFrame, id_col: str
) -> DataFrame:
    """Explode each hot fingerprint into one per window, keyed by all words in that window."""
    backward_length = col("reach")
    window = col("window")
    window_context = {
        "backward": F.slice("backward", 1, backward_length),
        "forward": F.slice("forward", 1, window - backward_length),
    }
    join_hot_keys = partial(
        join_salted, fingerprints, hot_keys, "key", [id_col, "place"]
    )
    windows = (
        join_hot_keys("semi")
        .withColumn(
            "reach", explode(sequence(window - F.size("forward"), F.size("backward")))
        )
        .withColumns(window_context)
        .withColumn("key", xxhash64("key", "reach", *window_context))
    )
    return join_hot_keys("anti").unionByName(windows.drop("reach"))

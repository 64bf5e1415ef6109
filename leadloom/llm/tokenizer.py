"""Tokenize text in Spark tasks using the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from leadloom.llm.corpus import (
    BLOCK_BYTES,
    Batches,
    split_text_batches,
    normalize_documents,
)

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_WORDS = 1 << 16
_REMEMBERED_STEMS = 1 << 20
_WORD_BLOCK_BYTES = 1 << 22
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PROBE_TEXT = " It's one\ttext,  with 12 words;\r\n\nand (three) lines. Voilà!? "

Encode = Callable[[pa.Array], pa.Array]
Encoded = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file, readable on the driver, and its end-of-sequence (EOS) token id.

    Set `by_word` if the tokenizer discards whitespace, never uses context across it, and splits
    words at punctuation. Tasks then cache the encoding of each distinct word, which produces the
    same ids much faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        if self.by_word and _make_word_encoder(tokenizer)(probe) != _encode(
            tokenizer, probe
        ):
            raise ValueError(
                f"{self.path} encodes white space, so it cannot work word by word"
            )
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise little-endian uint32."""
        max_id = max(self.end_id, *self.load().get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encoder(self, spark: SparkSession) -> Callable[[Batches], Encoded]:
        """Return an executor-side function yielding row blocks, token ids and per-row counts."""
        bc_tokenizer = spark.sparkContext.broadcast(self.load())

        def encode_blocks(batches: Batches) -> Encoded:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            if self.by_word:
                encode = _make_word_encoder(bc_tokenizer.value)
                block_bytes = _WORD_BLOCK_BYTES
            else:
                encode = partial(_encode, bc_tokenizer.value)
                block_bytes = BLOCK_BYTES
            for block in split_text_batches(batches, block_bytes):
                ids = encode(block["text"])
                counts = ids.value_lengths().to_numpy()
                ids_with_eos = np.insert(
                    ids.flatten().to_numpy(), np.cumsum(counts), self.end_id
                )
                yield block, ids_with_eos, counts + 1
                pa.default_memory_pool().release_unused()

        return encode_blocks


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, **extra: Column) -> DataFrame:
    """Return ``doc_id``, the `extra` columns and ``n_tokens``, which includes the EOS token."""
    corpus = normalize_documents(docs, **extra)
    encode_blocks = vocabulary.encoder(docs.sparkSession)

    def count_partition_tokens(batches: Batches) -> Batches:
        for block, _, counts in encode_blocks(batches):
            yield block.drop_columns("text").append_column("n_tokens", pa.array(counts))

    fields = [*corpus.drop("text").schema, StructField("n_tokens", LongType())]
    return corpus.mapInArrow(count_partition_tokens, StructType(fields))


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(
        strings.to_pylist(), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _make_word_encoder(tokenizer: Tokenizer) -> Encode:
    """Build a cached word encoder that splits cache misses into stem and trailing punctuation."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
    vocab = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocab.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    ] = True
    encoder = _CachedWordEncoder(
        partial(_encode_words, tokenizer, ends_word), _REMEMBERED_STEMS
    )

    def split_and_encode(words: pa.Array) -> pa.Array:
        return encoder(
            pc.replace_substring_regex(words, f"({_LETTER})([.,:;!?]+)$", r"\1 \2")
        )

    return _CachedWordEncoder(split_and_encode, _REMEMBERED_WORDS)


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words, joining alphabetic ones into one string if its tokens mark word boundaries."""

    def encode_joined(word_batch: pa.Array) -> pa.Array:
        ids = _encode(tokenizer, pa.array([" ".join(word_batch.to_pylist())])).flatten()
        end_offsets = np.flatnonzero(ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != len(word_batch):
            return _encode(tokenizer, word_batch)
        return pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)

    is_alpha = np.asarray(pc.match_substring_regex(words, f"^{_LETTER}+$"))
    encoded = [pa.array([], _TOKEN_IDS_TYPE)]
    for mask, encode in (is_alpha, encode_joined), (
        ~is_alpha,
        partial(_encode, tokenizer),
    ):
        batches = split_text_batches(
            [pa.record_batch({"text": words.filter(mask)})], block_bytes=2048
        )
        encoded += [encode(batch["text"]) for batch in batches]
    indices = (
        np.where(is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha))
        - 1
    )
    return pa.concat_arrays(encoded).take(indices)


class _CachedWordEncoder:
    """Word-level encoder that caches up to `cache_size` words and calls `encode` on misses."""

    def __init__(self, encode: Encode, cache_size: int):
        self._encode, self._size = encode, cache_size
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, strings: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(strings.cast(pa.large_string()))
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        all_ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        # Frequent words tend to appear early, so cache the first words seen.
        self._words, self._ids = (
            dict_array.dictionary[: self._size],
            all_ids[: self._size],
        )
        encoded = all_ids.take(dict_array.indices[n_cached:])
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(words.offsets), encoded.values
        )

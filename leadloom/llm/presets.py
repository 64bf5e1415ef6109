"""Tokenizer and packing presets shared by the reports and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from leadloom.llm.corpus import sanitized_text
from leadloom.llm.packing import pack_documents
from leadloom.llm.tokenizer import Vocabulary, count_tokens

SEQUENCE_LENGTH = 2048


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the end-of-word BPE vocabulary from `tokenizer_dir`, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=2, by_word=True)


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, so that no two in a sequence have the same source or text."""
    token_counts = count_tokens(
        docs,
        load_word_vocabulary(),
        source=col("source"),
        cluster=xxhash64(sanitized_text()),
    )
    return pack_documents(token_counts, SEQUENCE_LENGTH)

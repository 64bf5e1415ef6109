"""Read and write token ids as flat binary files that a trainer can memory-map.

A directory contains shards sorted by ``doc_id``, each stored as three little-endian arrays:

- ``part-N.tokens``: the concatenated token ids, as unsigned 16- or 32-bit integers;
- ``part-N.offsets``: unsigned 64-bit document start offsets in the shard, plus its end offset;
- ``part-N.docs``: the ``doc_id`` values, as signed 64-bit integers.

The Parquet table ``manifest``, written last, lists each shard with its base offsets: the number of
tokens and documents before it. Concatenating the ``.tokens`` files in name order gives the corpus.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadloom.llm.corpus import Batches, normalize_documents
from leadloom.llm.minimisers import group_start_mask
from leadloom.llm.storage import open_storage
from leadloom.llm.tokenizer import Encoded, Vocabulary
from leadloom.operators.ordering import with_running_totals
from leadloom.session import option_set
from leadloom.sources.paths import StoragePath
from leadloom.sources.scratch import materialize

_SHARD_SCHEMA = "name STRING, first_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"
# Keep batches small to leave task memory for the upstream sort and the encoder's word cache.
_WRITE_BATCH = "4m"
_READ_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shard_documents: int = 25_000
) -> DataFrame:
    """Tokenize each text, append the EOS id, write the shards to `path`, and return the manifest.

    `path` must be empty or absent, on storage that all executors can access through PyArrow. Files
    are renamed into place once complete and task retries are idempotent, so lost executors leave
    only hidden temporary files. An empty or null text produces just the EOS id. See
    `leadloom.llm.corpus` for how duplicate document ids and other irregular rows are handled.
    """
    spark = docs.sparkSession
    folder = StoragePath(docs.sparkSession, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    corpus = normalize_documents(docs)
    id_type = vocabulary.id_type()
    n_shards = max(
        -(-corpus.count() // shard_documents), spark.sparkContext.defaultParallelism
    )
    write_shard = partial(
        _write_shard, folder.qualified, vocabulary.encoder(spark), id_type
    )
    sorted_docs = corpus.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    with option_set(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _WRITE_BATCH):
        shards = materialize(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA))
    with_running_totals(shards, col("first_doc_id"), "n_docs", "n_tokens").select(
        *shards.columns,
        (col("n_docs_so_far") - col("n_docs")).alias("doc_base"),
        (col("n_tokens_so_far") - col("n_tokens")).alias("token_base"),
        lit(id_type.str).alias("id_type"),
    ).write.parquet((folder / "manifest").uri)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a completed output directory, with one row per shard."""
    return spark.read.parquet((StoragePath(spark, path) / "manifest").uri)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document from the token files.

    `start` is the document's global token offset; `ids` are little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, path)
    return shards.repartition(max(shards.count(), 1)).mapInArrow(
        partial(_read_shards, StoragePath(spark, path).qualified),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def load_array(uri: str, dtype: str) -> np.ndarray:
    """Load a shard file as an array: memory-mapped if local, otherwise read into memory."""
    fs, path = open_storage(uri)
    if isinstance(fs, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def _write_shard(
    folder: str,
    encode_blocks: Callable[[Batches], Encoded],
    id_type: np.dtype,
    batches: Batches,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}"
    doc_ids = []
    token_counts = [np.zeros(1, np.int64)]
    with _open_atomic_write(folder, f"{name}.tokens") as token_file:
        for block, ids, block_counts in encode_blocks(chain([first_batch], batches)):
            token_file.write(ids.astype(id_type))
            doc_ids.append(block["doc_id"].to_numpy().astype("<i8"))
            token_counts.append(block_counts)
    doc_ids = np.concatenate(doc_ids)
    offsets = np.cumsum(np.concatenate(token_counts))
    for suffix, values in ("offsets", offsets.astype("<u8")), ("docs", doc_ids):
        with _open_atomic_write(folder, f"{name}.{suffix}") as output_file:
            output_file.write(values)
    yield pa.record_batch(
        {
            "name": [name],
            "first_doc_id": doc_ids[:1],
            "n_docs": [len(doc_ids)],
            "n_tokens": offsets[-1:],
        }
    )


@contextmanager
def _open_atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, parent_dir = open_storage(folder)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, f"{parent_dir}/{name}")


def _read_shards(folder: str, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        prefix = f"{folder}/{shard['name']}"
        tokens = load_array(f"{prefix}.tokens", shard["id_type"])
        offsets = load_array(f"{prefix}.offsets", "<u8").astype(np.int64)
        doc_ids = load_array(f"{prefix}.docs", "<i8")
        batch_starts = np.flatnonzero(
            group_start_mask(offsets[:-1] // _READ_TOKENS)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            bounds = offsets[start : stop + 1]
            ids = np.split(
                tokens[bounds[0] : bounds[-1]].astype("<u4"), bounds[1:-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                    ),
                }
            )

"""Pack documents into training sequences using best-fit bin packing with conflict constraints."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from leadloom.llm.corpus import unique_rows
from leadloom.sources.scratch import materialize

_PACKED_SCHEMA = (
    "doc_id BIGINT, start BIGINT, n_tokens BIGINT, bin_id BIGINT, bin_offset BIGINT"
)


class _Bin(NamedTuple):
    """An open bin, with bitmasks of the sources and clusters it contains."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    token_counts: DataFrame,
    capacity: int = 2048,
    source: str | None = "source",
    cluster: str | None = "cluster",
    pool_size: int = 4096,
) -> DataFrame:
    """Pack ``(doc_id, n_tokens)`` rows into bins, returning one
    ``(doc_id, start, n_tokens, bin_id, bin_offset)`` row per chunk.

    A document is split only if it exceeds `capacity`, into full-size chunks and a remainder. No bin
    holds two chunks from the same `source` or the same duplicate `cluster`. Null values never
    conflict, and passing None instead of a column name disables that constraint.

    Chunks are hash-partitioned into pools of about `pool_size`, so that every pool reflects the
    corpus distribution however large one source or cluster is. Each pool is packed largest chunk
    first, with ties broken by id. Bin ids are unique but not consecutive. Documents with a null id
    or without a positive length are dropped, and rows are deduplicated by id, keeping the longest.
    Other columns are ignored.
    """
    conflict_cols = [
        (col(column) if column else lit(None)).cast("string").alias(name)
        for name, column in (("source", source), ("cluster", cluster))
    ]
    numeric_cols = [
        col(name).cast("bigint").alias(name) for name in ("doc_id", "n_tokens")
    ]
    documents = unique_rows(
        materialize(token_counts.select(*numeric_cols, *conflict_cols)), rank="n_tokens"
    )
    chunk_starts = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    chunks = (
        documents.filter("n_tokens > 0")
        .withColumn("start", explode(chunk_starts))
        .withColumn("n_tokens", least(col("n_tokens") - col("start"), lit(capacity)))
    )
    n_pools = max(-(-chunks.count() // pool_size), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        items = zip(
            pool["n_tokens"].to_pylist(),
            _labels_to_bitmasks(pool["source"]),
            _labels_to_bitmasks(pool["cluster"]),
        )
        bin_numbers, bin_offsets = np.array(list(best_fit(items, capacity))).T
        packed = pool.select(["doc_id", "start", "n_tokens"])
        packed = packed.append_column(
            "bin_id", pa.array(bin_numbers * n_pools + key[0].as_py())
        )
        return packed.append_column("bin_offset", pa.array(bin_offsets))

    pooled_chunks = chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "start"), n_pools)
    )
    return pooled_chunks.groupBy("pool").applyInArrow(pack_pool, _PACKED_SCHEMA)


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin number, offset)`` for each ``(size, source bit, cluster bit)`` item in order.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and scans forward to the tightest fit with no source or cluster conflict.
    """
    bins: list[_Bin] = []
    n_opened = 0
    for size, source_bit, cluster_bit in items:
        for idx in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[idx].sources & source_bit or bins[idx].clusters & cluster_bit):
                best_bin = bins.pop(idx)
                break
        else:
            best_bin = _Bin(capacity, n_opened)
            n_opened += 1
        yield best_bin.number, capacity - best_bin.residual
        if residual := best_bin.residual - size:
            bitmasks = best_bin.sources | source_bit, best_bin.clusters | cluster_bit
            insort(bins, _Bin(residual, best_bin.number, *bitmasks))


def _labels_to_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Encode a pool's labels as one-hot bitmasks, with 0 for null."""
    codes = labels.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]

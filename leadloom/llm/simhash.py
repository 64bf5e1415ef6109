"""Detect near-duplicates with SimHash, using exact tiled comparison of fingerprints.

When fingerprints are split into blocks of bits, two within Hamming distance `radius` differ in at
most `radius` blocks. Each way of masking out that many blocks partitions the fingerprints into
*groups*, and every close pair shares a group under at least one mask. Each group is sorted by
popcount and split into tiles. Tile pairs are compared by XOR and popcount, unless their popcount
ranges already rule out a match. The tile pairs of a large group are distributed across the cluster.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from leadloom.llm.components import connected_components, spanning_edges
from leadloom.llm.corpus import (
    Batches,
    split_text_batches,
    normalize_documents,
    texts_as_bytes,
    exclude_documents,
)
from leadloom.llm.hot_keys import join_salted
from leadloom.llm.minimisers import group_start_mask
from leadloom.sources.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14
# Shuffling one fingerprint takes about as long as this many comparisons.
_SHUFFLE_COST = 4000
_TILE_SCHEMA = "group BIGINT, lightest INT, heaviest INT, fingerprints ARRAY<BIGINT>, nodes ARRAY<BIGINT>"


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle: int = 4, radius: int = 4, tile_size: int = 512
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, fingerprint, component_id)``.

    Documents share an edge if their fingerprints differ in at most `radius` bits, and
    ``component_id`` is the minimum id in the connected component. Texts with no words get
    fingerprint 0, which is matched like any other. Null texts, duplicate ids and other edge cases
    are handled as described in `leadloom.llm.corpus`.
    """
    fingerprints_df = materialize(fingerprints(docs_df, shingle))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("size")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius, tile_size)
    )
    labels_df = distinct_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    counts_df = distinct_df.select("fingerprint", "size")
    labelled_df = join_salted(
        fingerprints_df, labels_df, "fingerprint", ["doc_id"], counts=counts_df
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns."""
    groups_df = find_near_duplicate_groups(docs_df, shingle, radius)
    return exclude_documents(docs_df, groups_df.filter("doc_id <> component_id"))


def fingerprints(docs_df: DataFrame, shingle: int = 4) -> DataFrame:
    """Compute each document's SimHash, returning ``(doc_id, fingerprint)``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is
    `shingle` consecutive words, or all words if there are fewer, with ASCII letters lowercased.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for block in split_text_batches(batches):
            simhashes = pa.array(
                [_fingerprint(text, shingle) for text in texts_as_bytes(block)],
                pa.int64(),
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "fingerprint": simhashes})

    return normalize_documents(docs_df).mapInArrow(
        compute_fingerprints, "doc_id BIGINT, fingerprint BIGINT"
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, tile_size: int = 512
) -> DataFrame:
    """Return edges connecting near-duplicate ``(fingerprint, node)`` rows.

    The edges form the same connected components as all pairs within Hamming distance `radius`.
    """
    masks = block_masks(distinct_df.count(), radius)
    sort_cols = ["group", "weight", "fingerprint"]
    tiles_df = materialize(
        distinct_df.withColumn(
            "mask", explode(array(*map(lit, masks)).cast("array<bigint>"))
        )
        .withColumn(
            "group", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        .select(
            "group", bit_count("fingerprint").alias("weight"), "fingerprint", "node"
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_split_into_tiles, tile_size=tile_size), _TILE_SCHEMA)
        .withColumn("tile", monotonically_increasing_id())
    )
    return _tile_pairs(tiles_df, radius).mapInArrow(
        partial(_compare_tiles, radius=radius), "node BIGINT, other BIGINT"
    )


def block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` match under at least one.

    More blocks mean more masks but smaller groups. The block count minimises the estimated cost.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1}, not {radius}")

    def estimate_cost(n_blocks: int) -> float:
        group_size = n_fingerprints / 2 ** (_BITS * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (_SHUFFLE_COST + group_size)

    n_blocks = min(range(radius + 1, _BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_votes = np.zeros(_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _split_into_tiles(batches: Batches, tile_size: int) -> Batches:
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        popcounts = batch["weight"].to_numpy()
        index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
        bounds = np.append(np.flatnonzero(index_in_group % tile_size == 0), len(groups))
        tile_starts = bounds[:-1]
        tiles = pa.record_batch(
            {
                "group": groups[tile_starts],
                "lightest": popcounts[tile_starts],
                "heaviest": popcounts[bounds[1:] - 1],
                "fingerprints": pa.ListArray.from_arrays(bounds, batch["fingerprint"]),
                "nodes": pa.ListArray.from_arrays(bounds, batch["node"]),
            }
        )
        # Drop singleton groups, except at batch boundaries, where they may continue in another batch.
        is_group_start = np.concatenate(
            [[False], group_start_mask(groups)[1:], [False]]
        )
        yield tiles.filter(
            ~(is_group_start[tile_starts] & is_group_start[tile_starts + 1])
        )


def _tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Pair each tile's contents with itself and with later tiles in its group that could match."""
    metadata_df = tiles_df.select("group", "tile", "lightest", "heaviest")
    pairs_df = (
        metadata_df.alias("a")
        .join(metadata_df.alias("b"), "group")
        .filter(col("a.tile") < col("b.tile"))
        .filter(col("b.lightest") - col("a.heaviest") <= radius)
        .select(col("a.tile").alias("left_tile"), col("b.tile").alias("right_tile"))
    )
    contents_df = tiles_df.select(
        "tile", struct("fingerprints", "nodes").alias("content")
    )
    for side in "left", "right":
        pairs_df = pairs_df.join(contents_df.toDF(f"{side}_tile", side), f"{side}_tile")
    return pairs_df.select("left", "right").union(
        contents_df.select("content", "content")
    )


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    for batch in filter(len, batches):
        edges = []
        columns = [*batch["left"].flatten(), *batch["right"].flatten()]
        for row in zip(*columns):
            left, left_nodes, right, right_nodes = (
                cell.values.to_numpy() for cell in row
            )
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            i, j = np.divmod(np.flatnonzero(distances <= radius), len(right))
            if (left_nodes[i] != right_nodes[j]).any():
                edges.append(np.stack(spanning_edges(left_nodes[i], right_nodes[j])))
        if edges:
            src, dst = spanning_edges(*np.hstack(edges))
            yield pa.record_batch({"node": src, "other": dst})

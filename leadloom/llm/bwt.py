"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge by interleave refinement.

The merge follows Holt and McMillan (2014), with longest common prefix (LCP) lengths computed as in
Egidi and Manzini (2017). A shard is a sequence of non-empty strings over the symbols 1 to 255, each
terminated by `END`. Its *rows* are its suffixes in sorted order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadloom.llm.minimisers import group_start_mask

END = 0
# Number of symbols that fit in a 64-bit integer.
_STRIDE = 8


class MergedBwt(NamedTuple):
    """The rows of all shards in merged order.

    `rows` holds indices into the concatenated shard BWTs. `common_prefix` holds each row's LCP
    length with the previous row, capped at the merge depth and never extending past an END.
    """

    rows: np.ndarray
    common_prefix: np.ndarray


def compute_bwt(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT (the symbol preceding each row) and its suffix array."""
    padded = np.concatenate([symbols, np.full(_STRIDE - 1, END, np.uint8)])
    keys = np.ndarray(len(symbols), ">u8", padded, strides=1).astype(np.uint64)
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.zeros(len(symbols) + 1, np.int64)
    depth = _STRIDE
    while tied.size:
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        is_group_start = group_start_mask(keys[order])
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied + 1, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[suffix_array[tied]] << 32 | ranks[suffix_array[tied] + depth]
        depth *= 2
    return symbols[suffix_array - 1], suffix_array


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Interleave the shards' rows by their first `depth` symbols, using only their BWTs.

    Given an interleave sorted by ``h`` symbols, a stable bucket sort on the eight preceding symbols
    yields one sorted by ``h + 8``. Rows that are still tied form a block. The LCP of two adjacent
    rows is derived from the pass in which their block splits and the last eight symbols of the
    resulting blocks. Suffixes are never compared directly.
    """
    prefixes, lf_jump = _build_prefixes_and_jumps(bwts)
    positions = np.arange(len(prefixes))
    prefix_order = np.argsort(prefixes, kind="stable")
    prefix_bytes = (
        prefixes[prefix_order].astype(">u8").view(np.uint8).reshape(-1, _STRIDE)
    )
    is_boundary = group_start_mask(prefixes[prefix_order])
    bucket_keys = np.empty_like(positions)
    bucket_keys[prefix_order] = np.cumsum(is_boundary) << 32
    terminated = np.flatnonzero(prefix_bytes[:, -1] == END)
    is_boundary[terminated] = True

    rows, tail_indices, has_lcp = prefix_order, positions, positions == 0
    lcp = np.where(has_lcp, 0, depth)
    for sorted_depth in range(0, depth, _STRIDE):
        if sorted_depth:
            rows = lf_jump[rows]
            order = np.sort(bucket_keys[rows] | positions) & 0xFFFFFFFF
            rows, tail_indices = rows[order], tail_indices[order]
            rows[terminated] = prefix_order[terminated]
            has_lcp = is_boundary
            is_boundary = is_boundary | group_start_mask(
                np.cumsum(is_boundary, dtype=np.int32)[order]
            )
        new_boundaries = np.flatnonzero(is_boundary & ~has_lcp)
        previous, current = (
            prefix_bytes.take(tail_indices[new_boundaries - lag], axis=0)
            for lag in (1, 0)
        )
        lcp[new_boundaries] = sorted_depth + np.argmin(
            (previous == current) & (current != END), axis=1
        )
        if is_boundary.all():
            break
    return MergedBwt(rows, np.minimum(lcp, depth))


def _build_prefixes_and_jumps(
    bwts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's eight-symbol prefix (truncated at END) and the eight-step LF mapping."""
    concatenated = np.concatenate(bwts)
    offsets = np.cumsum([0, *map(len, bwts)])
    inverse_lf = np.concatenate(
        [offset + np.argsort(bwt, kind="stable") for offset, bwt in zip(offsets, bwts)]
    )
    first_symbols = concatenated[inverse_lf].astype(np.uint64) << np.uint64(56)
    prefixes, inverse_jump = first_symbols, inverse_lf
    for _ in range(_STRIDE - 1):
        prefixes = first_symbols | (prefixes[inverse_lf] >> np.uint64(8)) * (
            first_symbols != END
        )
        inverse_jump = inverse_lf[inverse_jump]
    lf_jump = np.empty_like(inverse_jump)
    lf_jump[inverse_jump] = np.arange(len(inverse_jump))
    return prefixes, lf_jump

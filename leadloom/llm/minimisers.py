"""NumPy routines that run on executors to split texts into words and select minimisers.

A *window* is a fixed number of consecutive units, either bytes or words. Its *minimiser* is the
n-gram within it that has the minimum hash. Identical windows have the same minimiser, and adjacent
windows usually share one, so a few minimisers represent all windows of a text.
"""

from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_POSITIONS = 1 << 16
_SPACE = ord(" ")


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimiser. Positions are relative to each text."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    place: np.ndarray
    key: np.ndarray


def build_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and optionally lowercases."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


class Words:
    """The words in a batch of texts, after applying a table from `build_translation_table`.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` contains words ``offsets[t]`` up to
    ``offsets[t + 1]`` (exclusive), and begins at ``data[origins[t]]``.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self.starts, self.origins)

    def hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Equal words get equal hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.stops - self.starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefix = uint64_view[self.starts] << excess_bits >> excess_bits
        suffix = uint64_view[np.maximum(self.stops - 8, self.starts)] << excess_bits
        return _mix_hashes(_mix_hashes(prefix) + suffix + lengths.astype(np.uint64))

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        return (
            self.data[self.starts[start] : self.stops[stop - 1]].split()
            if start < stop
            else []
        )


def minimiser_runs(
    units: np.ndarray, offsets: np.ndarray, window: int, gram_size: int
) -> MinimiserRuns:
    """Group windows into runs by minimiser, given unsigned `units` and each text's start offset."""
    eligible_texts = np.flatnonzero(np.diff(offsets) >= window)
    if not eligible_texts.size:
        return MinimiserRuns(*[eligible_texts] * 5)
    text_starts = offsets[eligible_texts]
    window_limits = offsets[eligible_texts + 1] - window + 1
    run_starts, positions, keys = _minimisers(units, window, gram_size)

    boundaries = np.sort(np.concatenate([run_starts, text_starts, window_limits]))
    boundaries = boundaries[group_start_mask(boundaries)]
    text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    in_bounds = (text_idx >= 0) & (boundaries[:-1] < window_limits[text_idx])
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    text_idx = text_idx[in_bounds]
    run_idx = np.searchsorted(run_starts, start, "right") - 1
    text_start = text_starts[text_idx]
    relative_positions = (
        values - text_start for values in (start, stop, positions[run_idx])
    )
    return MinimiserRuns(
        eligible_texts[text_idx],
        *relative_positions,
        _mix_hashes(keys[run_idx]).view(np.int64),
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def validate_window(window: int, gram_size: int) -> None:
    """Raise ValueError if minimisers cannot be computed for these window and n-gram sizes."""
    if not 1 <= gram_size <= window <= _MAX_POSITIONS // 2:
        raise ValueError(
            f"need 1 <= gram <= window <= {_MAX_POSITIONS // 2}, not {gram_size} and {window}"
        )


def _gram_hashes(units: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = np.multiply(units, np.uint64(_HASH_MULTIPLIER), dtype=np.uint64)
    for step in _doubling_steps(gram_size):
        scaled = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return hashes


def _minimisers(units: np.ndarray, window: int, gram_size: int) -> list[np.ndarray]:
    """Return the window indices where the minimiser changes, with its position and hash.

    N-grams are ranked by the top 16 bits of their hash, with ties going to the leftmost. The
    position is packed into the low half of a 32-bit integer, so taking the minimum also gives the
    argmin. Units are processed in chunks so that positions fit in 16 bits.
    """
    chunk_results = []
    for chunk_start in range(0, len(units) - window + 1, _MAX_POSITIONS - window + 1):
        hashes = _gram_hashes(
            units[chunk_start : chunk_start + _MAX_POSITIONS], gram_size
        )
        minima = (hashes >> np.uint64(48)).astype(np.uint32) << 16
        minima |= np.arange(len(minima), dtype=np.uint32)
        for step in _doubling_steps(window - gram_size + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        run_starts = np.flatnonzero(group_start_mask(minima))
        positions = (minima[run_starts] % _MAX_POSITIONS).astype(np.int64)
        chunk_results.append(
            (chunk_start + run_starts, chunk_start + positions, hashes[positions])
        )
    run_starts, positions, keys = map(np.concatenate, zip(*chunk_results))
    return [
        values[group_start_mask(positions)] for values in (run_starts, positions, keys)
    ]


def _doubling_steps(width: int) -> list[int]:
    """Return the offsets at which to combine values pairwise until each covers `width` inputs."""
    return [
        min(1 << bit, width - (1 << bit)) for bit in range((width - 1).bit_length())
    ]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(29))

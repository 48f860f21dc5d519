"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    shifted = np.empty_like(mixed)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= multiplier
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element: lengths 2, 0, 1 give 0, 0, 2."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return concatenated integer ranges: starts 5, 0 and lengths 2, 3 give 5, 6, 0, 1, 2."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split a flat array into one view per sequence."""
    return [
        values[start:end] for start, end in pairwise([0, *np.cumsum(lengths).tolist()])
    ]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each entry spans ``width`` elements: 6 gives 1, 2, 2."""
    span = 1
    while span < width:
        yield (step := min(span, width - span))
        span += step


def shingles(
    symbols: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``width`` symbols within each sequence, and return the hashes and their count per sequence.

    Symbols must be non-zero and unsigned. A sequence shorter than ``width``, even an empty one, yields one shingle.
    """
    padding = np.maximum(width - lengths, 0)
    if padding.any():
        symbols = np.insert(symbols, np.repeat(np.cumsum(lengths), padding), 0)
    hashes = symbols
    for step, multiplier in zip(
        doubling_steps(width), mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        shifted = hashes[step:]
        hashes = hashes[:-step] * multiplier
        hashes += shifted
    is_full_window = np.ones(len(symbols), dtype=bool)
    is_full_window[
        (np.cumsum(lengths + padding)[:, None] - np.arange(1, width)).ravel()
    ] = False
    return mix64(hashes[is_full_window[: len(hashes)]]), lengths + padding - width + 1

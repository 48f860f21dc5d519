"""Build the suffix array of a block of bytes by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nightaudit.llm.arrays import find_runs

COMPARISON_BATCH_SIZE = 1 << 13


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by their first ``depth`` bytes. The data is zero-padded at the end.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. L-type suffixes (larger than their
    successor) use induced sorting: an ascending bucket scan reaches the successor first and enqueues them in order.
    """
    if not len(data):
        return np.empty(0, np.int64)
    starts, lengths = find_runs(data)
    is_s_type = np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], False), lengths
    )
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]
    s_buckets = {
        int(data[s_suffixes[start]]): s_suffixes[start : start + length]
        for start, length in zip(*find_runs(data[s_suffixes]))
    }

    l_queues = defaultdict(list, {int(data[-1]): [np.array([len(data) - 1])]})
    sorted_chunks = []

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, length in zip(*find_runs(data[predecessors])):
            l_queues[int(data[predecessors[start]])].append(
                predecessors[start : start + length]
            )

    # Within a bucket, L-type suffixes precede S-type suffixes.
    for byte in range(256):
        while byte in l_queues:
            emit_and_induce(np.concatenate(l_queues.pop(byte)))
        if byte in s_buckets:
            emit_and_induce(s_buckets[byte])
    return np.concatenate(sorted_chunks)


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with the previous entry, capped at ``depth``."""
    prefixes = _prefixes(data, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    for start in range(1, len(suffixes), COMPARISON_BATCH_SIZE):
        rows = prefixes[suffixes[start - 1 : start + COMPARISON_BATCH_SIZE]]
        mismatches = np.ones((len(rows) - 1, depth + 1), dtype=bool)
        mismatches[:, :depth] = rows[1:] != rows[:-1]
        lcp[start : start + COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)

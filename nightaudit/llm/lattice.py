"""A fixed subword vocabulary and a lattice for marginalising over all word segmentations (Kudo, 2018)."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from nightaudit.llm.arrays import find, segment_ids, ranges, find_runs
from nightaudit.llm.texts import utf8

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
NUM_BYTE_VALUES = 256
ZIPF_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Distinct subword pieces as byte strings, with their natural log probabilities and a trie for matching them.

    ``branches`` holds the sorted trie transitions, encoded as ``256 * node + byte``. Branch i leads to node i + 1.
    """

    pieces: list[bytes]
    scores: np.ndarray
    branches: np.ndarray
    piece_of_branch: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary by normalising positive weights.

        Missing single bytes are added with the minimum weight (byte fallback), so any text can be segmented.
        """
        min_weight = min(weights.values(), default=1.0)
        weights = {
            bytes([byte]): min_weight for byte in range(NUM_BYTE_VALUES)
        } | weights
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        probabilities = np.array(list(weights.values()))
        return cls(
            list(weights),
            np.log(probabilities / probabilities.sum()),
            np.array(
                [
                    nodes[prefix[:-1]] * NUM_BYTE_VALUES + prefix[-1]
                    for prefix in nodes
                    if prefix
                ]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in nodes if prefix]),
        )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``.

        Unigram model scores are log probabilities and are used directly. BPE model scores are integers that only rank
        the pieces, so their probabilities are derived from the ranks using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + ZIPF_OFFSET)
            if np.array_equal(scores, np.round(scores))
            else np.exp(scores)
        )
        return cls.of(
            dict(
                zip(
                    (
                        piece.replace(WORD_START, " ").encode()
                        for piece in model.id_to_piece(ids)
                    ),
                    weights,
                )
            )
        )


class Lattice:
    """A segmentation lattice with one edge between byte boundaries per piece occurrence. Words do not share nodes."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        word_bytes, lengths = utf8(words)
        word_ids = segment_ids(lengths)
        offsets = ranges(0, lengths)
        remaining_bytes = lengths[word_ids] - offsets
        positions, node, span, edges = (
            np.arange(len(word_bytes)),
            np.zeros(len(word_bytes), np.int64),
            0,
            [],
        )
        while len(positions) or not edges:
            branch = find(
                vocabulary.branches,
                node * NUM_BYTE_VALUES + word_bytes[positions + span],
            )
            positions, branch, span = (
                positions[branch >= 0],
                branch[branch >= 0],
                span + 1,
            )
            piece_ids = vocabulary.piece_of_branch[branch]
            edges.append(
                np.stack([positions, np.full(len(positions), span), piece_ids])[
                    :, piece_ids >= 0
                ]
            )
            positions, node = (
                positions[remaining_bytes[positions] > span],
                branch[remaining_bytes[positions] > span] + 1,
            )
        edges = np.concatenate(edges, axis=1)
        positions, span, self._pieces = edges[:, np.argsort(offsets[edges[0]])]

        self._words, self._scores = word_ids[positions], vocabulary.scores[self._pieces]
        self._sources, self._targets = (
            positions + self._words,
            positions + self._words + span,
        )
        self._last = np.cumsum(lengths + 1) - 1
        self._first = self._last - lengths
        self._steps = [
            slice(start, start + length)
            for start, length in zip(*find_runs(offsets[positions]))
        ]
        self._nodes = len(word_bytes) + len(lengths)
        self._vocabulary_size = len(vocabulary.scores)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting each word by its count."""
        forward = self._forward()
        backward = np.full(self._nodes, -np.inf)
        backward[self._last] = 0
        for step in reversed(self._steps):
            np.logaddexp.at(
                backward,
                self._sources[step],
                self._scores[step] + backward[self._targets[step]],
            )
        edge_log_probs = forward[self._sources] + self._scores + backward[self._targets]
        posterior = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posterior * word_counts[self._words], self._vocabulary_size
        )

    def _forward(self) -> np.ndarray:
        """Compute the forward log probability of each node.

        Each step processes the edges that start at the same offset within their words, so no two share a target.
        """
        forward = np.full(self._nodes, -np.inf)
        forward[self._first] = 0
        for step in self._steps:
            targets = self._targets[step]
            forward[targets] = np.logaddexp(
                forward[targets], forward[self._sources[step]] + self._scores[step]
            )
        return forward

"""Weakly supervised quality classifier: a linear model trained on the combined votes of heuristic labelling functions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, when, xxhash64

from nightaudit.llm.arrays import find_runs, mix64
from nightaudit.llm.label_model import LabelModel, fit_label_model
from nightaudit.llm.tables import Workspace
from nightaudit.llm.texts import (
    Columns,
    hash_strings,
    map_slices,
    slice_batches,
    sum_per_text,
    words,
)

# RE2 patterns for word-level boolean features.
WORD_FEATURE_PATTERNS = {
    "plain": r"""^[("'\p{Pi}¿¡]?[\pL\pM]+(?:[-'’][\pL\pM]+)*[)"'\p{Pf}]?[.,;:!?]?$""",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "symbols": r"[#*$%&|<>=~^{}\\]",
    "letterless": r"^\PL*$",
    "punctuation_runs": r"[\pP\pS]{2}",
    "short": r"^\p{Ll}{1,3}[.,]?$",
    "sentence_ends": r"""\pL[.!?。][)"'\p{Pf}]?$""",
}
SIGNALS = ("n_words", "n_distinct", "stutters", *WORD_FEATURE_PATTERNS)
# Patterns are compiled per slice and matched once per distinct word in it, so larger slices amortize the cost.
TRAIT_SLICE_BYTES = 1 << 20

# (positive, negative) SQL conditions for each labelling function, which abstains if neither holds. Signals are word counts.
LABELLERS = {
    "plain_words": (
        "plain > 0.85 * n_words AND stutters < 0.2 * n_words",
        "plain < 0.6 * n_words AND n_words >= 8",
    ),
    "symbol_load": ("false", "symbols > 0.25 * n_words AND symbols > 1"),
    "punctuation_noise": (
        "false",
        "punctuation_runs > 0.4 * n_words AND punctuation_runs > 1",
    ),
    "shouting": ("false", "capitals > 0.5 * n_words AND capitals > 2"),
    "few_letters": (
        "false",
        "n_words = 0 OR letterless > 0.3 * n_words AND letterless > 4",
    ),
    "stuttering": ("false", "stutters > 0.4 * n_words AND stutters > 2"),
    "variety": (
        "n_distinct > 2 * sqrt(n_words) AND plain > 0.7 * n_words",
        "n_distinct < 1.5 * sqrt(n_words) AND n_words >= 20",
    ),
    "function_words": (
        "short BETWEEN 0.1 * n_words AND 0.7 * n_words AND stutters < 0.2 * n_words AND 2 * plain > n_words",
        "short < 0.03 * n_words AND n_words >= 40",
    ),
    "sentences": (
        "sentence_ends > 0.02 * n_words AND stutters + symbols + punctuation_runs < 0.2 * n_words",
        "sentence_ends = 0 AND n_words >= 60",
    ),
}

NEGATIVE_SAMPLE_FRACTION = 0.15
DESCENT_STEPS = 200
# A text's word frequencies, its shape frequencies and the intercept each have a norm of at most one, which bounds the
# curvature of the logistic loss by 3/4.
STEP_SIZE = 4 / 3


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model over the relative frequencies of hashed words and word shapes."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null texts and texts with no words score 0."""
        weights = self.weights
        intercept = self.intercept
        slice_bytes = TRAIT_SLICE_BYTES

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for part in slice_batches([pa.record_batch({"text": texts})], slice_bytes):
                features, text_indices = _hashed_features(part["text"], len(weights))
                n_words = np.bincount(text_indices, minlength=len(part))
                logits = intercept + np.bincount(
                    text_indices, weights[features].sum(axis=0), len(part)
                ) / n_words.clip(1)
                scores.append(np.where(n_words > 0, _sigmoid(logits), 0.0))
            return pa.array(np.concatenate(scores))

        return quality_score(text)


def train_quality_scorer(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    sample_size: int = 5000,
    num_features: int = 1 << 14,
) -> QualityScorer:
    """Estimate labelling function accuracies on all rows, then fit the scorer to the posterior labels of a sample.

    The sample has at most ``sample_size`` distinct texts, with a fixed fraction reserved for negative examples, however
    rare they are. It takes the smallest text hashes, so it is deterministic. Only its sparse vectors, of at most
    ``num_features`` entries each, are collected. If all texts get the same label, the scorer predicts that label for
    every text with at least one word.
    """
    texts = docs.select(xxhash64("text").alias("text_hash"), col("text").cast("string"))
    schema = ", ".join(f"{name} long" for name in ("text_hash", *SIGNALS))
    signals = map_slices(texts, _count_signals, schema, TRAIT_SLICE_BYTES)
    vote_columns = [
        when(expr(negative_condition), -1)
        .when(expr(positive_condition), 1)
        .otherwise(0)
        .alias(name)
        for name, (positive_condition, negative_condition) in labellers.items()
    ]
    with Workspace(docs.sparkSession) as workspace:
        votes = workspace.store(
            signals.select(
                "text_hash", (col("n_words") > 0).alias("has_words"), *vote_columns
            )
        )
        label_model = fit_label_model(votes, list(labellers))
        posteriors = (
            votes.where("has_words")
            .groupBy("text_hash")
            .agg(F.max(label_model.posterior()).alias("posterior"))
        )
        max_negatives = math.ceil(NEGATIVE_SAMPLE_FRACTION * sample_size)
        negatives = (
            posteriors.where("posterior < 0.5")
            .orderBy("text_hash")
            .limit(max_negatives)
        )
        positives = (
            posteriors.where("posterior >= 0.5")
            .orderBy("text_hash")
            .limit(sample_size - max_negatives)
        )
        sample_labels = workspace.store(negatives.unionByName(positives))
        min_prob, max_prob = sample_labels.agg(
            F.min("posterior"), F.max("posterior")
        ).first()
        if min_prob is None or min_prob >= 0.5 or max_prob < 0.5:
            return QualityScorer(
                np.zeros(1),
                -np.inf if max_prob is not None and max_prob < 0.5 else np.inf,
                label_model,
            )
        sample = texts.join(broadcast(sample_labels), "text_hash").dropDuplicates(
            ["text_hash"]
        )
        vectors = _sparse_vectors(sample, num_features).toArrow().sort_by("text_hash")
    return QualityScorer(*_fit_logistic(vectors, num_features), label_model)


def classify_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Return each input row's ``doc_id``, ``quality_score`` and whether the score meets the threshold (``kept``).

    Null texts and texts with no words are rejected. Identical texts get identical scores.
    """
    scores = docs.select("doc_id", scorer.score("text").alias("quality_score"))
    return scores.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Return the rows kept by ``classify_quality``, with all columns. Requires no shuffle."""
    return docs.where(scorer.score("text") >= threshold)


def _sparse_vectors(sample: DataFrame, size: int) -> DataFrame:
    def count_features(part: pa.RecordBatch) -> Columns:
        features, text_indices = _hashed_features(part["text"], size)
        flat_indices = np.sort((text_indices * size + features).ravel())
        starts, counts = find_runs(flat_indices)
        rows, columns = np.divmod(flat_indices[starts], size)
        offsets = np.searchsorted(rows, np.arange(len(part) + 1))
        return {
            "text_hash": part["text_hash"],
            "posterior": part["posterior"],
            "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(
                offsets, (counts / np.bincount(text_indices)[rows]).astype(np.float32)
            ),
        }

    schema = "text_hash long, posterior double, indices array<int>, values array<float>"
    return map_slices(sample, count_features, schema, TRAIT_SLICE_BYTES)


def _fit_logistic(vectors: pa.Table, size: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression to the posteriors, minimising cross-entropy with Nesterov accelerated gradient descent.

    Features are unscaled and training stops early, so a rare word cannot gain enough weight to dominate a prediction.
    """
    columns, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("indices", "values")
    )
    lengths = pc.list_value_length(vectors["indices"]).to_numpy()
    labels = vectors["posterior"].to_numpy()
    columns = columns.astype(np.intp)
    starts = np.cumsum(lengths) - lengths
    weights = lookahead = np.zeros(size + 1)
    for step in range(DESCENT_STEPS):
        errors = (
            _sigmoid(
                np.add.reduceat(lookahead[columns] * values, starts) + lookahead[-1]
            )
            - labels
        )
        gradient = np.append(
            np.bincount(columns, np.repeat(errors, lengths) * values, size),
            errors.sum(),
        )
        prev_weights = weights
        weights = lookahead - STEP_SIZE * gradient / len(labels)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_word_features(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, dict[str, np.ndarray]]:
    """Return the dictionary-encoded words, each word's text index, and a boolean mask per feature.

    The ``stutters`` mask flags words that repeat the previous word.
    """
    tokens, text_indices = words(texts)
    encoded = tokens.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    masks = {"stutters": np.ones(len(token_ids), dtype=bool)}
    masks["stutters"][find_runs(text_indices, token_ids)[0]] = False
    for name, pattern in WORD_FEATURE_PATTERNS.items():
        masks[name] = pc.match_substring_regex(encoded.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )[token_ids]
    return encoded, text_indices, masks


def _count_signals(part: pa.RecordBatch) -> Columns:
    encoded, text_indices, masks = _extract_word_features(part["text"])
    n_words = np.bincount(text_indices, minlength=len(part))
    run_starts, _ = find_runs(
        np.sort(text_indices * len(encoded.dictionary) + encoded.indices.to_numpy())
    )
    return {
        "text_hash": part["text_hash"],
        "n_words": n_words,
        "n_distinct": np.bincount(text_indices[run_starts], minlength=len(part)),
        **{name: sum_per_text(mask, n_words) for name, mask in masks.items()},
    }


def _hashed_features(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices for each word and its shape (its feature bitmask), plus each word's text index."""
    encoded, text_indices, masks = _extract_word_features(texts)
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    word_shapes = sum(
        mask.astype(np.uint64) << bit for bit, mask in enumerate(masks.values())
    )
    return (np.stack([word_hashes, mix64(word_shapes)]) % size).view(
        np.int64
    ), text_indices

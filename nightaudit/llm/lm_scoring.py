"""Document scoring by marginal probability under a subword unigram model.

Each text is ASCII-lowercased and tokenized into words plus one end token. Subword pieces never cross word boundaries,
so a document's lattice is the concatenation of its word lattices, and its probability is the product of the word
probabilities. Each distinct word is therefore scored once, and the scores are joined back to the word occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    log10,
    octet_length,
    when,
    xxhash64,
)

from nightaudit.llm.lattice import Lattice, Vocabulary
from nightaudit.llm.tables import Workspace, join_groups, materialize_result
from nightaudit.llm.texts import Columns, id_and_text, map_slices, slice_batches, words

# Words never contain a line feed, so it is safe to use as the end-of-text token. It maps to the single-byte piece.
END = "\n"
# Total pseudo-count given to the vocabulary's original scores when adapting them to a corpus.
PRIOR_PIECES = 1000.0
# Broadcast the most frequent short tokens to avoid shuffling their occurrences.
COMMON_TOKENS = 200_000
COMMON_TOKEN_BYTES = 32


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    num_iterations: int = 2,
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its text as ``score``.

    The set of pieces is fixed. Their scores are first adapted to the rows where ``is_training`` is true, using
    ``num_iterations`` rounds of expectation-maximisation (EM). With zero iterations or no training rows, segmentations
    are weighted by the vocabulary's original scores.

    As a baseline, ``base_score`` is the log10 probability under the training token counts with add-one smoothing.
    ``n_tokens`` counts the words plus the end token, ``n_known`` counts those seen in training, and ``train_tokens`` is
    the total number of training tokens. A null text is treated as empty and has only the end token. Duplicate rows each
    count in training and get the same result.
    """
    texts = id_and_text(docs, coalesce(is_training, lit(False)).alias("training"))
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.store(count_tokens(texts))
        train_counts = counts.where("trained > 0")
        train_tokens, n_distinct = train_counts.agg(
            coalesce(F.sum("trained"), lit(0)), count("*")
        ).first()
        adapted_vocabulary = adapt_scores(vocabulary, train_counts, num_iterations)
        doc_totals = _sum_by_document(
            texts, workspace.store(_with_marginals(counts, adapted_vocabulary))
        )
        scores = doc_totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                col("log_counts")
                - col("n_tokens") * math.log10(train_tokens + n_distinct + 1)
            ).alias("base_score"),
            "score",
        )
        return materialize_result(scores)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count each distinct ``token`` across all rows (``occurrences``) and across training rows (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, text_indices = _tokenize(batch["text"])
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        train_counts = np.bincount(
            token_ids[batch["training"].to_numpy(zero_copy_only=False)[text_indices]],
            minlength=size,
        )
        return {
            "token": encoded.dictionary,
            "occurrences": np.bincount(token_ids),
            "trained": train_counts,
        }

    partial_counts = map_slices(
        texts,
        count_batch,
        "token string, occurrences long, trained long",
        slice_bytes=1 << 22,
    )
    return partial_counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
    )


def adapt_scores(
    vocabulary: Vocabulary, counts: DataFrame, num_iterations: int
) -> Vocabulary:
    """Re-estimate piece probabilities from token counts using EM. Only one value per piece is collected."""
    prior = PRIOR_PIECES * np.exp(vocabulary.scores)
    for _ in range(num_iterations):
        expected_counts = prior + _expected_piece_counts(counts, vocabulary)
        vocabulary = replace(
            vocabulary, scores=np.log(expected_counts / expected_counts.sum())
        )
    return vocabulary


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens, text_indices = words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END, tokens.type), len(texts))
    return pa.concat_arrays([tokens, end_tokens]), np.append(
        text_indices, np.arange(len(texts))
    )


def _with_lattice_text(counts: DataFrame) -> DataFrame:
    """Add the lattice input as ``text``, prefixing each word with a space to match word-initial pieces."""
    return counts.withColumn(
        "text", when(col("token") == END, END).otherwise(concat(lit(" "), "token"))
    )


def _expected_piece_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.scores))
        for batch in slice_batches(batches):
            piece_counts += Lattice(batch["text"], vocabulary).expected_counts(
                batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "expected": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = (
        _with_lattice_text(counts)
        .select("text", "trained")
        .mapInArrow(sum_counts, "piece long, expected double")
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["expected"].to_numpy(),
        len(vocabulary.scores),
    )


def _with_marginals(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def compute_marginals(batch: pa.RecordBatch) -> Columns:
        marginal = Lattice(batch["text"], vocabulary).log_marginals() / math.log(10)
        return {
            **{name: batch[name] for name in ("token", "occurrences", "trained")},
            "marginal": marginal,
        }

    schema = "token string, occurrences long, trained long, marginal double"
    return map_slices(_with_lattice_text(counts), compute_marginals, schema)


def _sum_by_document(texts: DataFrame, token_scores: DataFrame) -> DataFrame:
    """Aggregate token statistics per document. Common tokens use a broadcast join, so only the rest are shuffled."""

    def explode_tokens(batch: pa.RecordBatch) -> Columns:
        tokens, indices = _tokenize(batch["text"])
        return {
            "doc_id": batch["doc_id"].take(indices),
            "text_hash": batch["text_hash"].take(indices),
            "token": tokens,
        }

    keyed_texts = texts.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    tokens = map_slices(
        keyed_texts, explode_tokens, "doc_id long, text_hash long, token string"
    )
    short_token_scores = token_scores.where(octet_length("token") <= COMMON_TOKEN_BYTES)
    common_scores = broadcast(
        short_token_scores.orderBy(desc("occurrences"), "token").limit(COMMON_TOKENS)
    )
    unmatched_tokens = tokens.join(common_scores, "token", "left_anti")
    rare_tokens = join_groups(
        unmatched_tokens,
        token_scores,
        "token",
        size="occurrences",
        spread_by=["doc_id", "text_hash"],
    )

    doc_totals = (
        tokens.join(common_scores, "token")
        .unionByName(rare_tokens)
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(col("token") == END).alias("rows"),
            count("*").alias("n_tokens"),
            count_if(col("trained") > 0).alias("n_known"),
            F.sum(log10(col("trained") + 1)).alias("log_counts"),
            F.sum("marginal").alias("score"),
        )
    )
    # Duplicate rows were aggregated together. Each contributed one end token, which gives the row count to divide by.
    return doc_totals.selectExpr(
        "doc_id",
        "n_tokens DIV rows AS n_tokens",
        "n_known DIV rows AS n_known",
        "log_counts / rows AS log_counts",
        "score / rows AS score",
        "explode(sequence(1, rows)) AS repeat",
    )

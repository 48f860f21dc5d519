"""Tests for subword lattices and lattice-based document scoring."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from nightaudit.llm import lm_scoring, queries
from nightaudit.llm.lattice import Lattice, Vocabulary
from nightaudit.llm.lm_scoring import score_documents
from nightaudit.llm.sql import WORD_UNIGRAM_SCORES_SQL
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, make_edge_case_rows, without_broadcasts

VOCABULARY = Vocabulary.of(
    {
        b"a": 9,
        b"b": 5,
        b" ": 4,
        b"ab": 6,
        b" a": 3,
        b"aba": 2,
        b"bab": 1,
        "é".encode(): 0.5,
    }
)
WORDS = [" abab", "a", "", " baéab", "ababababa", "x"]


def enumerate_segmentations(word):
    if not word:
        yield (), 1.0
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            for suffix_ids, probability in enumerate_segmentations(word[len(piece) :]):
                yield (piece_id, *suffix_ids), probability * math.exp(
                    VOCABULARY.scores[piece_id]
                )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(
            sum(
                probability for _, probability in enumerate_segmentations(word.encode())
            )
        )
        for word in WORDS
    ]
    assert Lattice(pa.array(WORDS), VOCABULARY).log_marginals() == pytest.approx(
        expected
    )


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(VOCABULARY.pieces))
    for frequency, word in enumerate(WORDS, 1):
        segmentations = list(enumerate_segmentations(word.encode()))
        for piece_ids, probability in segmentations:
            np.add.at(
                expected,
                list(piece_ids),
                frequency
                * probability
                / sum(segmentation[1] for segmentation in segmentations),
            )
    assert Lattice(pa.array(WORDS), VOCABULARY).expected_counts(
        np.arange(1, 7)
    ) == pytest.approx(expected)


def test_document_score_matches_full_document_lattice(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_TOKENS", 1)
    tokenized_docs = [
        corpus.split_words((row[1] or "").translate(corpus.LOWER_ASCII))
        for row in make_edge_case_rows()
    ]
    log_marginals = Lattice(
        pa.array(
            ["".join(f" {word}" for word in words) + "\n" for words in tokenized_docs]
        ),
        VOCABULARY,
    ).log_marginals()
    expected = pa.table(
        {
            "doc_id": [row[0] for row in make_edge_case_rows()],
            "n_tokens": [len(words) + 1 for words in tokenized_docs],
            "n_known": [0] * len(tokenized_docs),
            "score": log_marginals / math.log(10),
        }
    )
    with without_broadcasts(spark):
        docs_df = corpus.with_clashing_columns(documents(spark, make_edge_case_rows()))
        scores_df = score_documents(
            docs_df, VOCABULARY, is_training=lit(None).cast("boolean")
        )
    assert np.isfinite(log_marginals).all()
    assert_same_rows(scores_df.select(expected.column_names), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_word_counts_and_base_scores_match_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    ids = [row[0] for row in corpus.read_rows(data_dir, "documents")]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids],
        }
    )
    expected = corpus.run_sql(WORD_UNIGRAM_SCORES_SQL, data_dir, folds=folds)
    assert_same_rows(
        queries.lattice_likelihood(spark, data_dir).drop("score"), expected
    )


def test_adaptation_improves_held_out_scores_more_than_reversed_text(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    reversed_df = docs_df.where("doc_id % 5 = 0").selectExpr(
        "-1 - doc_id AS doc_id", "reverse(text) AS text"
    )
    totals = [Counter(), Counter()]
    for n_passes, total in enumerate(totals):
        is_training = expr("doc_id % 5 > 0")
        scores_df = score_documents(
            docs_df.union(reversed_df),
            Vocabulary.from_sentencepiece(),
            is_training,
            n_passes,
        )
        total.update(
            dict(
                scores_df.where(~is_training)
                .groupBy(col("doc_id") >= 0)
                .sum("score")
                .collect()
            )
        )
    before, after = totals
    assert after[True] > 0.7 * before[True] and after[False] < 1.5 * after[True]

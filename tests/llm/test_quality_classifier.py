"""Tests for the label model and the quality scorer trained on its weak labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from nightaudit.llm import quality_classifier, queries
from nightaudit.llm.label_model import fit_label_model
from nightaudit.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_scorer,
)
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    make_edge_case_rows,
    make_edge_case_texts,
    generate_prose,
    split_words,
    with_clashing_columns,
)


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.65, "d": 0.6, "e": 0.4}
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        name: np.where(
            rng.random(len(true_labels)) < accuracy, true_labels, -true_labels
        )
        * (rng.random(len(true_labels)) < 0.7)
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pd.DataFrame({**votes, "truth": true_labels}))
    model = fit_label_model(votes_df, list(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    correct_count = votes_df.where(
        (model.posterior() > 0.5) == (col("truth") > 0)
    ).count()
    assert correct_count > 1.1 * np.sum((sum(votes.values()) >= 0) == (true_labels > 0))


def test_held_out_predictions_match_manual_labels(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scorer = train_quality_scorer(
        docs.join(labels, "doc_id", "left_anti"), sample_size=400
    )
    confusion_matrix = to_multiset(
        classify_quality(docs, scorer).join(labels, "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_keeps_all_clean_corpus_and_drops_all_spam_corpus(spark):
    clean_df = documents(
        spark,
        to_document_rows([generate_prose(seed, 1 + seed * 7) for seed in range(30)]),
    )
    spam_df = documents(spark, to_document_rows(["BUY$$$ " * 50, "WIN!! " * 80]))
    assert drop_low_quality(clean_df, train_quality_scorer(clean_df)).count() == 30
    assert drop_low_quality(spam_df, train_quality_scorer(spam_df)).count() == 0


def test_scores_are_independent_of_slice_size(spark, monkeypatch):
    docs = documents(spark, to_document_rows(make_edge_case_texts())).coalesce(1)
    default_scores = dict(
        classify_quality(docs, train_quality_scorer(docs)).drop("kept").collect()
    )
    monkeypatch.setattr(quality_classifier, "TRAIT_SLICE_BYTES", 1)
    small_slice_scores = dict(
        classify_quality(docs, train_quality_scorer(docs)).drop("kept").collect()
    )
    assert small_slice_scores == default_scores and any(
        0 < score < 1 for score in small_slice_scores.values()
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scorer = train_quality_scorer(docs)
    predictions_df = classify_quality(docs, scorer)
    filtered_df = drop_low_quality(docs, scorer)
    expected_zero_score_flags = Counter(
        (doc_id, not split_words(text)) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert (
        to_multiset(predictions_df.select("doc_id", col("quality_score") == 0))
        == expected_zero_score_flags
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset(predictions_df.where("kept").select("doc_id"))
    assert {14, 15, 17, 18, 19} <= {row.doc_id for row in filtered_df.collect()} - {
        12
    } and filtered_df.where("doc_id = 12").isEmpty()

"""Tests for language identification using rank-order n-gram profiles."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, expr

from nightaudit.llm import language_id, queries
from nightaudit.llm.language_id import gram_text, identify_languages, learn_profiles
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)


def count_ngrams(text):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split(" ")
    ngrams = (
        f" {word} "[i : i + n]
        for word in words
        if word
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts, top_k):
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]


def find_nearest_language(text, profiles, profile_size, max_doc_ngrams):
    doc_ngrams = rank_ngrams(count_ngrams(text), max_doc_ngrams)
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else profile_size
                for rank, ngram in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return (
        (lang, 1 - distance / (profile_size * len(doc_ngrams)))
        if doc_ngrams
        else ("und", 0.0)
    )


def test_profiles_and_distances_match_reference_on_edge_cases(spark):
    tied_rows = [
        (50 + i, generate_prose(7, 50, "αβγδεζ"), lang, None, None)
        for i, lang in enumerate(["el", "El"])
    ]
    rows = [
        *make_edge_case_rows(),
        *tied_rows,
        (60, "12 34", "digits", None, None),
        (61, generate_prose(8, 90, "aeñót"), "es", None, None),
    ]
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        counts_by_lang[lang] += count_ngrams(text)
    expected_profiles = {
        lang: rank_ngrams(counts, 120)
        for lang, counts in counts_by_lang.items()
        if lang and counts
    }

    docs_df = with_clashing_columns(documents(spark, rows))
    profiles = learn_profiles(docs_df, size=120)
    assert {
        lang: list(map(gram_text, ngrams)) for lang, ngrams in profiles.grams.items()
    } == expected_profiles
    expected_predictions = Counter(
        (doc_id, *find_nearest_language(text, expected_profiles, 120, 40))
        for doc_id, text, *_ in rows
    )
    assert (
        to_multiset(identify_languages(docs_df, profiles, document_grams=40))
        == expected_predictions
    )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    predictions_df = queries.language_id(spark, medium_dir).join(docs_df, "doc_id")
    assert (
        predictions_df.where("held_out")
        .agg(avg(expr("int(lang_pred = lang)")))
        .first()[0]
        >= 0.98
    )


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(12)]
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 20),
            "secret" if is_held_out else None,
            None,
            None,
        )
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]
    predictions_df = queries.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert any(held_out_mask) and to_multiset(predictions_df) == Counter(
        (doc_id, is_held_out, "und", 0.0)
        for doc_id, is_held_out in enumerate(held_out_mask)
    )


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_PROFILE_GRAMS", 10)
    with pytest.raises(ValueError, match="really a language"):
        learn_profiles(documents(spark, to_document_rows([generate_prose(1, 30)])))

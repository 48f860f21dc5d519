"""Tests for the corpus pipeline and for every corpus query on empty input tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from nightaudit.llm import queries
from nightaudit.llm.tables import materialize_result
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)

QUERIES = [
    queries.source_mix,
    queries.host_quality_rules,
    queries.near_duplicates,
    queries.warc_round_trip,
    queries.repeated_spans,
    queries.language_id,
    queries.lattice_likelihood,
    queries.weak_label_quality,
    queries.fuzzy_line_dedup,
    queries.benchmark_contamination,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.columns[0] in ("doc_id", "page_id") and result.collect() == []


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    clean_texts = [generate_prose(seed, 120) for seed in range(20)]
    footer = generate_prose(50, 20)
    benchmark_text = generate_prose(51, 20)
    # The spam documents are synthetic test data.
    spam_texts = [
        " ".join(f"{word}$$$" for word in generate_prose(seed, 80).split())
        for seed in range(60, 64)
    ]
    near_duplicate = clean_texts[3].replace(". ", ".\n")
    contaminated_text = f"{generate_prose(52, 90)} {benchmark_text}"
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts[:2]),
        *clean_texts[2:],
        *spam_texts,
        clean_texts[4],
        near_duplicate,
        contaminated_text,
    ]
    rows = [
        (doc_id, text, lang, "only", n_chars)
        for doc_id, text, lang, _, n_chars in to_document_rows(texts)
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_text)])
    )

    expected_texts = [texts[0], *clean_texts[1:]]
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert to_multiset(
        result_df.where("copy = 1").select("doc_id", "text", "n_chars")
    ) == Counter(
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    )
    assert 0 < result_df.where("copy = 2").count() < len(expected_texts)


def test_all_stages_preserve_input_columns_on_edge_case_rows(spark, odd_corpus):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    for _, stage in corpus_pipeline.STAGES:
        result = materialize_result(stage(spark, docs, odd_corpus))
        assert result.columns == docs.columns
        assert set(
            to_multiset(
                result.select("row", "original", "n_lines", "size", "`odd.name`")
            )
        ) == {("mine",) * 5}

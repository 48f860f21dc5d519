"""Tests for suffix arrays and for removing spans that already occur in an earlier document."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightaudit.llm import queries, repeated_spans
from nightaudit.llm.repeated_spans import remove_repeated_spans
from nightaudit.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm import corpus
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
    id_sort_key,
    without_broadcasts,
)


def brute_force_span_dedup(rows, min_length=50):
    texts = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text, *_ in rows),
        key=lambda row: id_sort_key(row[0]),
    )
    first_doc_by_window, expected = {}, Counter()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if (
                first_doc_by_window.setdefault(
                    text[offset : offset + min_length], doc_id
                )
                != doc_id
            ):
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return expected


def collect_results(deduplicated_df):
    rows = deduplicated_df.collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.sampled_from([1, 2, 5, 9, 70]),
)
def test_two_stage_suffix_sort_matches_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data, depth)
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in suffix_offsets
    ]
    assert sorted(suffix_offsets) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        adjacent_common_prefixes(data, suffix_offsets, depth).tolist() == expected_lcp
    )


def test_removes_only_repeated_spans_of_at_least_50_bytes(spark):
    text = generate_prose(1, 60)
    cross_document_span = f"({text[75:125]})"
    adjacent_spans = text[:60] + text[140:200]
    texts = [
        text[:100],
        f"<{text[:50]}>",
        f"[{text[:49]}]",
        text[100:200],
        cross_document_span,
        adjacent_spans,
    ]
    spans = {
        row[0]: list(row[2])
        for row in collect_results(
            remove_repeated_spans(documents(spark, to_document_rows(texts)))
        )
    }
    assert spans == {0: [], 1: [(1, 51)], 2: [], 3: [], 4: [], 5: [(0, 120)]}


@pytest.mark.parametrize("length", [1, 11, 50])
def test_splitting_skewed_buckets_preserves_all_matches(spark, monkeypatch, length):
    for name, value in {
        "PIECE_WINDOWS": 200,
        "BLOCK_BYTES": 3000,
        "HOT_HOME_BYTES": 1500,
    }.items():
        monkeypatch.setattr(repeated_spans, name, value)
    base_text = generate_prose(1, 90)
    boilerplate = generate_prose(2, 7)
    boilerplate_texts = [
        f"{generate_prose(i % 40, 5, 'ab')}{boilerplate}{generate_prose(i % 23, 5, 'éa')}"
        for i in range(300)
    ]
    rows = to_document_rows(
        [
            *boilerplate_texts,
            *(replace_random_words(base_text, i % 70, 3) for i in range(100)),
            *[base_text] * 50,
            *["z" * 5000] * 2,
        ]
    )
    with without_broadcasts(spark):
        assert collect_results(
            remove_repeated_spans(documents(spark, rows), length)
        ) == brute_force_span_dedup(rows, length)


def test_edge_case_rows_match_brute_force(spark):
    deduplicated_df = remove_repeated_spans(
        corpus.with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert collect_results(deduplicated_df) == brute_force_span_dedup(
        make_edge_case_rows()
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_span_dedup(
            corpus.read_rows(medium_dir, "documents")
        )
    ]
    assert to_multiset(queries.repeated_spans(spark, medium_dir)) == Counter(expected)

"""Tests for near-duplicate line removal."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from nightaudit.llm import similarity
from nightaudit.llm.line_dedup import CharacterShingles, dedup_lines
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

COLUMNS = ["doc_id", "text", "n_lines", "n_lines_removed"]


@cache
def shingle_set(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(one, other):
    intersection_size = len(shingle_set(one) & shingle_set(other))
    return intersection_size / (
        len(shingle_set(one)) + len(shingle_set(other)) - intersection_size
    )


def brute_force_dedup(rows):
    doc_lines = [
        (doc_id, [] if text is None else text.split("\n")) for doc_id, text, *_ in rows
    ]
    occurrences = sorted(
        (id_sort_key(doc_id), i, line)
        for doc_id, lines in doc_lines
        for i, line in enumerate(lines)
    )
    first_positions = {
        line: (doc_id, i)
        for doc_id, i, line in reversed(occurrences)
        if corpus.split_words(line)
    }
    components = corpus.find_connected_components(
        list(first_positions), lambda one, other: jaccard(one, other) >= 0.8
    )
    canonical_positions = {
        line: min(map(first_positions.get, members))
        for line, members in components.items()
    }
    expected = Counter()
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if line not in canonical_positions
            or canonical_positions[line] == (id_sort_key(doc_id), i)
        ]
        expected[
            doc_id,
            "\n".join(retained_lines) if lines else None,
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


@pytest.mark.parametrize("n_words", [4, 12, 200])
def test_signatures_estimate_jaccard_for_short_and_long_lines(n_words):
    lines = [generate_prose(seed, n_words) for seed in range(300)]
    edited_lines = [
        replace_random_words(line, seed, 1 + n_words // 20)
        for seed, line in enumerate(lines)
    ]
    signatures, edited_signatures = (
        CharacterShingles().signatures(pa.array(texts))
        for texts in (lines, edited_lines)
    )
    assert np.mean(signatures == edited_signatures) == pytest.approx(
        np.mean(list(map(jaccard, lines, edited_lines))), abs=0.015
    )


@pytest.mark.parametrize("shingles", [20, 50, 400])
def test_lsh_bands_find_pairs_at_threshold(shingles):
    lines = [generate_prose(seed, 100)[: shingles + 7] for seed in range(1000)]
    truncated_lines = [line[: -shingles // 5] for line in lines]
    signatures, truncated_signatures = (
        CharacterShingles().signatures(pa.array(texts))
        for texts in (lines, truncated_lines)
    )
    assert (signatures == truncated_signatures).reshape(1000, 20, 5).all(axis=2).any(
        axis=1
    ).mean() >= 0.995


def test_keeps_blank_lines_and_first_of_transitive_duplicates(spark):
    line = generate_prose(1, 40)
    first = line[:107]
    second = line[8:115]
    third = line[16:123]
    assert jaccard(first, third) < 0.8
    deduped_df = dedup_lines(
        documents(
            spark,
            to_document_rows([f"own\n\n{third}\n\nown", f"{first}\n \nOwn", second]),
        )
    )
    assert to_multiset(deduped_df.select(COLUMNS)) == Counter(
        [(0, f"own\n\n{third}\n", 5, 1), (1, " \nOwn", 3, 1), (2, "", 1, 1)]
    )


def test_frequent_line_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 20_000)
    footer = generate_prose(1, 24)
    notice = generate_prose(2, 30)
    rows = to_document_rows(
        [
            f"{generate_prose(seed, 12)}\n{footer}\n{replace_random_words(notice, seed, 1 + seed % 3)}"
            for seed in range(10, 610)
        ]
    )
    with without_broadcasts(spark):
        deduped_df = dedup_lines(documents(spark, rows), CharacterShingles(bands=40))
        assert to_multiset(deduped_df.select(COLUMNS)) == brute_force_dedup(rows)


def test_edge_cases_match_brute_force_and_preserve_columns(spark):
    deduped_df = dedup_lines(
        corpus.with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert to_multiset(deduped_df.select(COLUMNS)) == brute_force_dedup(
        make_edge_case_rows()
    )
    assert set(
        to_multiset(deduped_df.select("row", "lines", "removed", "`odd.name`"))
    ) == {("mine",) * 4}

"""Tests for DartMinHash signatures and near-duplicate clustering."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest

from nightaudit.llm import similarity, union_find
from nightaudit.llm.arrays import mix64
from nightaudit.llm.near_duplicates import (
    dart_signatures,
    drop_near_duplicates,
    near_duplicate_classes,
)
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


@cache
def shingle_counts(text):
    words = corpus.split_words(text.translate(corpus.LOWER_ASCII))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def is_near(one, other):
    one, other = shingle_counts(one), shingle_counts(other)
    intersection_size = sum(
        min(one[shingle], other[shingle]) for shingle in one.keys() & other.keys()
    )
    return 5 * intersection_size >= 4 * (
        one.total() + other.total() - intersection_size
    )


def brute_force_clusters(rows):
    components = corpus.find_connected_components(
        [row[1] for row in rows if row[1] is not None], is_near
    )
    member_ids = [
        [id_sort_key(row[0]) for row in rows if row[1] in components.get(text, ())]
        for _, text, *_ in rows
    ]
    return Counter(
        (row[0], min(ids, default=id_sort_key(row[0])), len(ids) or 1)
        for row, ids in zip(rows, member_ids)
    )


@pytest.mark.parametrize("sizes", [(3, 4), (30, 100), (9000, 10_000)])
def test_signatures_estimate_weighted_jaccard(sizes):
    match_rates = []
    for trial in range(40):
        regions = mix64(
            np.concatenate(
                [np.arange(size, dtype=np.uint64) + trial * 10**6 for size in sizes]
            )
        )
        left_signature, right_signature = dart_signatures(regions, np.array(sizes), 160)
        match_rates.append(np.mean(left_signature == right_signature))
    assert np.mean(match_rates) == pytest.approx(sizes[0] / sizes[1], abs=0.02)


def test_union_signature_is_elementwise_min_of_subset_signatures():
    regions = mix64(np.arange(900, dtype=np.uint64))
    subset_signatures = dart_signatures(regions, np.array([1, 2, 97, 800]), 160)
    assert np.array_equal(
        subset_signatures.min(axis=0), dart_signatures(regions, np.array([900]), 160)[0]
    )


def test_threshold_is_exact_and_shingles_are_weighted_by_count(spark):
    words = generate_prose(1, 104).split()
    repeated_text = generate_prose(2, 20)
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        f"{repeated_text} " * 2,
        f"{repeated_text} " * 6,
    ]
    clusters_df = near_duplicate_classes(documents(spark, to_document_rows(texts)))
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
    }


def test_large_lsh_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 12_000)
    monkeypatch.setattr(similarity, "FEW_BLOCKS", 1)
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 40)
    base_text = generate_prose(1, 150)
    prefix = generate_prose(2, 100)
    edit_chain = [generate_prose(3, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(150)
    ]
    prefixed_texts = [
        f"{prefix} {generate_prose(seed, 30)}" for seed in range(100, 200)
    ]
    rows = to_document_rows(
        [
            *variants,
            *edit_chain,
            *prefixed_texts,
            *(replace_random_words(text, 0, 2) for text in prefixed_texts[:10]),
            *[edit_chain[9]] * 600,
        ]
    )
    with without_broadcasts(spark):
        assert to_multiset(
            near_duplicate_classes(documents(spark, rows)).drop("kept")
        ) == brute_force_clusters(rows)


def test_edge_cases_match_brute_force(spark):
    clusters_df = near_duplicate_classes(
        corpus.with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert to_multiset(clusters_df.drop("kept")) == brute_force_clusters(
        make_edge_case_rows()
    )
    assert all(
        row.kept == (row.class_id == id_sort_key(row.doc_id))
        for row in clusters_df.collect()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, cluster_id)
        for doc_id, cluster_id, _ in brute_force_clusters(make_edge_case_rows())
        if cluster_id == id_sort_key(doc_id)
    }
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "row")) == Counter(
        (doc_id, "mine") for doc_id, _ in representatives
    )

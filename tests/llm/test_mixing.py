"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightaudit.llm import queries
from nightaudit.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    split_words,
    with_clashing_columns,
    without_broadcasts,
)


def make_sized_documents(spark, sizes):
    return documents(
        spark,
        [
            (doc_id, "w " * n_words, None, source, None)
            for doc_id, (source, n_words) in enumerate(sizes)
        ],
    )


def collect_targets(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # In code point order, Z, a, é and null get weights 5, 2, 1 and 5 and split a budget of 600 words.
    # Z is capped at 20, and redistributing its excess pushes source "a" over its cap of 130.
    docs_df = make_sized_documents(
        spark, [("a", 65), (None, 225), ("é", 100), ("Z", 10)]
    )
    assert collect_targets(
        plan_mix(docs_df, cyclic_weights([5, 2, 1]), 1.5, 2)
    ) == pytest.approx({"Z": 20, "a": 130, "é": 75, None: 375})


def test_skips_empty_or_zero_weight_sources_and_leaves_excess_budget_unused(spark):
    docs_df = make_sized_documents(
        spark, [("empty", 0), ("unwanted", 90), ("wanted", 10)]
    )
    plan_df = plan_mix(
        docs_df, named_weights({"empty": 9, "wanted": 1}), budget=1, max_rate=3
    )
    assert to_multiset(plan_df.select("source", "target", "copies")) == Counter(
        [("empty", 0, 0), ("unwanted", 0, 0), ("wanted", 30, 3)]
    )


def test_fractional_sampling_rate_uses_seeded_stochastic_rounding(spark):
    docs_df = make_sized_documents(spark, [("only", 3)] * 4000)
    plans = [
        plan_mix(docs_df, named_weights({"only": 1}), 2.3, seed=seed).select(
            "doc_id", "copies"
        )
        for seed in (0, 1)
    ]
    copy_counts = Counter(row.copies for row in plans[0].collect())
    assert set(copy_counts) == {2, 3} and copy_counts[3] == pytest.approx(1200, abs=100)
    assert to_multiset(plans[0]) != to_multiset(plans[1])
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(7), named_weights({"only": 1}), 2.3
    )
    assert to_multiset(repartitioned_plan_df.select("doc_id", "copies")) == to_multiset(
        plans[0]
    )


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    with without_broadcasts(spark):
        mixed_df = mix_sources(docs_df, cyclic_weights([1]), budget=2, max_rate=2)
        actual = to_multiset(
            mixed_df.select("doc_id", "size", "copy", "row", "weight", "`odd.name`")
        )
    expected = [
        (row[0], len(split_words(row[1])), copy, "mine", "mine", "mine")
        for row in make_edge_case_rows()
        for copy in (1, 2)
    ]
    assert actual == Counter(expected)


def test_sampled_source_sizes_are_close_to_targets(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    source_stats = mix_df.groupBy("source", "target", "source_size").agg(
        F.sum("taken").alias("taken"),
        F.sum(col("size") ** 2).alias("squares"),
        F.max("copies").alias("copies"),
    )
    source_stats = source_stats.collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(row.source_size for row in source_stats)
    )
    assert all(
        abs(row.taken - row.target) <= 2 * math.sqrt(row.squares) and row.copies <= 2
        for row in source_stats
    )

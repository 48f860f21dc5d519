"""Tests for quality rules and host-level filtering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from nightaudit.llm import queries
from nightaudit.llm.host_rules import (
    fit_beta_prior,
    evaluate_host_rules,
    text_signals,
    url_host,
)
from nightaudit.llm.sql import RULE_COUNTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_clashing_columns,
)


def test_text_signals_match_hand_computed_values(spark):
    docs_df = documents(
        spark,
        to_document_rows(["a b c é#\n \n<a b c\nb c é#\n \nb c é#", "a b", "c a b c"]),
    )
    assert to_multiset(text_signals(docs_df, lit(None)).drop("host")) == Counter(
        [(0, 13, 17, 4, 1, 9), (1, 2, 2, 0, 0, 0), (2, 4, 4, 0, 0, 0)]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_counts_match_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(RULE_COUNTS_SQL, data_dir)
    assert_same_rows(
        queries.host_quality_rules(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_rejects_host_only_with_sufficient_evidence(spark):
    counts_by_host = {f"fine{i}": (i % 4, 20) for i in range(30)}
    counts_by_host |= {"spam": (90, 10), "new": (2, 1), None: (40, 1)}
    rows = [
        (i, generate_prose(i, 10 if i < failures else 70), None, host, None)
        for host, (failures, passes) in counts_by_host.items()
        for i in range(failures + passes)
    ]
    result_df = evaluate_host_rules(documents(spark, rows), col("source"))
    expected = {
        host: 0 if host == "spam" else passes
        for host, (_, passes) in counts_by_host.items()
    }
    assert dict(result_df.groupBy("host").agg(count_if("kept")).collect()) == expected


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failures.tolist()),
        "host_documents long, host_failures long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [["https://WWW.Example.com:8/a?b"], ["not a url"], [None]], "url string"
    )
    assert [row[0] for row in urls_df.select(url_host("url")).collect()] == [
        "example.com",
        None,
        None,
    ]


def test_evaluates_every_edge_case_row(spark):
    result_df = evaluate_host_rules(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        col("source"),
        max_failure_rate=1,
    )
    passing_ids = {14, 15, 16, 17, 18, 19}
    expected = [
        (doc_id, doc_id in passing_ids or doc_id is None and text is not None)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(result_df.select("doc_id", "kept")) == Counter(expected)

"""Tests for benchmark decontamination using phrase and proximity search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from nightaudit.llm import queries
from nightaudit.llm.decontamination import (
    build_index,
    contamination_report,
    drop_contaminated,
    find_phrases,
)
from nightaudit.llm.sql import BENCHMARK_CONTAMINATION_SQL
from nightaudit.llm.tables import Workspace, materialize_result
from nightaudit.session import setting
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    to_document_rows,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("tables", "broadcast_bytes"), [("medium_dir", "10m"), ("odd_corpus", "-1")]
)
def test_benchmark_contamination_matches_sql(request, spark, tables, broadcast_bytes):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert 0 < sum(expected["contaminated"].to_pylist()) < expected.num_rows
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        assert_same_rows(
            queries.benchmark_contamination(spark, data_dir).select(
                expected.column_names
            ),
            expected,
        )


def test_report_matches_hand_computed_values(spark):
    benchmark_df = spark.createDataFrame(
        [(9, "a b c d"), (10, "B-c, d"), (None, "p q"), (11, "x y z")], BENCHMARK_SCHEMA
    )
    texts = ["o A b. C d o", "x o y o z p q", "x o o y o z", "z y x", None]
    report_df = contamination_report(
        documents(spark, to_document_rows(texts)), benchmark_df, window=3, slop=2
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 6, 4, ["10", "9"], [], True),
        (1, 7, 2, [], ["11"], True),
        (2, 6, 0, [], [], False),
        (3, 3, 0, [], [], False),
        (4, 0, 0, [], [], False),
    ]


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [rng.choices("aaabbcd", k=14) for _ in range(40)]
    phrases = ["a", "a a", "d c", "a b a", "c a a d", "b b b b", "a d a b c"]
    expected_min_gaps = {}
    for doc_id, words in enumerate(texts):
        for phrase in phrases:
            candidates = combinations(range(len(words)), len(phrase.split()))
            gaps = [
                positions[-1] - positions[0] + 1 - len(positions)
                for positions in candidates
                if [words[i] for i in positions] == phrase.split()
            ]
            if min(gaps, default=9) <= 2:
                expected_min_gaps[doc_id, phrase] = min(gaps)
    with Workspace(spark) as workspace:
        index_df = workspace.store(
            build_index(
                documents(spark, to_document_rows([" ".join(words) for words in texts]))
            )
        )
        matches_df = find_phrases(
            workspace,
            index_df,
            spark.createDataFrame(zip(phrases), "phrase string"),
            slop=2,
        )
        actual = matches_df.groupBy("id", "phrase").min("gaps").collect()
    assert {
        (doc_id, phrase): gaps for doc_id, phrase, gaps in actual
    } == expected_min_gaps


def test_reports_and_drops_contaminated_edge_cases_without_python_udfs(
    spark, monkeypatch
):
    plans, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda workspace, df: plans.append(get_physical_plan(df))
        or original_store(workspace, df),
    )
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    benchmark_df = materialize_result(
        with_clashing_columns(
            spark.createDataFrame(
                [(0, generate_prose(1, 12))] * 2 + [(1, None)], BENCHMARK_SCHEMA
            )
        )
    )
    labels = [
        (doc_id, generate_prose(1, 12) in (text or "").lower())
        for doc_id, text, *_ in make_edge_case_rows()
    ]

    report_df = contamination_report(docs_df, benchmark_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert to_multiset(report_df.select("doc_id", "n_hit")) == Counter(
        (doc_id, 12 * is_contaminated) for doc_id, is_contaminated in labels
    )
    assert to_multiset(clean_df.select("doc_id", "term")) == Counter(
        (doc_id, "mine") for doc_id, is_contaminated in labels if not is_contaminated
    )
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )

"""Tests that prefiltering large tables to reduce shuffle volume does not change results."""

from __future__ import annotations

import re

import pytest

from nightaudit.operators import changes, sieve
from nightaudit.operators.dedup import greatest_per_key
from nightaudit.operators.joins import semi_join
from nightaudit.operators.layout import materialize
from nightaudit.queries import bookings, medallion, quality
from nightaudit.session import setting
from nightaudit.sources.inputs import Inputs
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import collect_tuples

RESERVATION_QUERIES = [
    medallion.booking_rollup,
    bookings.stay_night_revenue,
    bookings.approx_rate_percentiles,
    bookings.booking_pace,
    bookings.channel_mix,
    quality.expectation_report,
    quality.expectation_warnings,
    bookings.reservations_normalised,
]


@pytest.fixture
def assert_sifted_alike(monkeypatch):
    """Return a helper that forces prefiltering and asserts that it uses the given key and preserves results."""

    def check(build_df, key):
        expected = build_df().toArrow()
        monkeypatch.setattr(sieve, "SIFT_FROM_BYTES", 0)
        prefiltered_df = build_df()
        assert f"xxhash64({key}#" in get_physical_plan(prefiltered_df)
        assert "bit_or" in get_physical_plan(prefiltered_df)
        assert_same_rows(prefiltered_df, expected)

    return check


def test_duplicate_filter_has_low_false_positive_rate(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 1000, nullif(id % 500, 7), id) AS key", "id"
    )
    candidates_df, unique_df = sieve.split_by_duplicate_keys(df, ["key"])
    candidate_ids = collect_tuples(candidates_df, "id")
    assert candidate_ids[:1000] == [(i,) for i in range(1000)]
    assert len(candidate_ids) < 1100
    assert len(candidate_ids) + unique_df.count() == 100_000


@pytest.mark.parametrize("words", [1, 16, sieve.FILTER_WORDS])
def test_greatest_per_key_is_unaffected_by_filter_saturation(
    spark, monkeypatch, assert_sifted_alike, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(3_000).selectExpr(
        "string(if(id < 1000, nullif(id % 300, 7), id)) AS key", "id % 7 AS value"
    )
    assert_sifted_alike(lambda: greatest_per_key(materialize(df), ["key"]), "key")


@pytest.mark.parametrize("query", RESERVATION_QUERIES)
def test_reservation_queries_prefilter_duplicate_candidates(
    spark, odd_dir, assert_sifted_alike, query
):
    assert_sifted_alike(lambda: query(spark, odd_dir), "reservation_id")


def test_merge_prefilters_target_when_change_log_exceeds_broadcast_threshold(
    spark, odd_dir, assert_sifted_alike
):
    inputs = Inputs(spark, odd_dir)
    key = "reservation_id"
    target_df = materialize(
        changes.snapshot_as_changes(inputs.read("reservations"), key)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        assert_sifted_alike(
            lambda: changes.merge_changes(
                target_df, inputs.read("reservation_changes"), key
            ),
            key,
        )


def test_semi_join_matches_null_keys_and_mixed_integer_types(
    spark, assert_sifted_alike
):
    df = spark.range(500).selectExpr(
        "nullif(id, 3) AS key", "string(nullif(id % 3, 0)) AS part"
    )
    lookup_df = spark.range(9).selectExpr(
        "int(nullif(id, 3)) AS key", "string(nullif(id % 3, 0)) AS part"
    )
    assert semi_join(df, lookup_df, ["key", "part"]).count() == 9
    assert_sifted_alike(
        lambda: semi_join(materialize(df), lookup_df, ["key", "part"]), "key"
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_detects_duplicates_regardless_of_hot_key_sample_fraction(
    spark, monkeypatch, share
):
    monkeypatch.setattr(sieve, "SAMPLED_SHARE", share)
    df = spark.range(0, 400, 1, 4).selectExpr(
        "if(id % 100 < 20, nullif(id % 100, 7), id) AS key", "id"
    )
    candidates_df, unique_df = sieve.split_by_duplicate_keys(df, ["key"])
    assert collect_tuples(candidates_df, "id") == [
        (i,) for i in range(400) if i % 100 < 20
    ]
    assert unique_df.count() == 320


@pytest.mark.parametrize(
    "query",
    [
        bookings.approx_rate_percentiles,
        bookings.booking_pace,
        bookings.channel_mix,
        quality.expectation_report,
        quality.expectation_warnings,
        bookings.reservations_normalised,
    ],
)
def test_key_count_partitions_scale_with_input_size(spark, odd_dir, monkeypatch, query):
    def get_num_partitions(bytes_per_task):
        monkeypatch.setattr(sieve, "COUNTED_BYTES_PER_TASK", bytes_per_task)
        shuffle_pattern = (
            r"hashpartitioning\(_hash#\w+, _salt#\w+, (\d+)\), REPARTITION_BY_NUM"
        )
        return max(
            map(
                int,
                re.findall(shuffle_pattern, get_physical_plan(query(spark, odd_dir))),
            )
        )

    monkeypatch.setattr(sieve, "SIFT_FROM_BYTES", 0)
    assert get_num_partitions(20) >= 2 * get_num_partitions(40)

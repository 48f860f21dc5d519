"""Tests that per-task memory usage stays bounded as input tables grow."""

from __future__ import annotations

import re

import pytest

from nightaudit.jobs.change_capture import merge_sources
from nightaudit.operators import layout, sieve
from nightaudit.queries import bookings, quality, sql
from nightaudit.session import setting
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.writer import write_audited
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_avoids_sort_merge_join_when_hotel_master_exceeds_broadcast_threshold(
    spark, odd_dir
):
    expected = bookings.reservations_normalised(spark, odd_dir).toArrow()
    with setting(spark, BROADCAST_THRESHOLD_KEY, "1"):
        reservations_df = bookings.reservations_normalised(spark, odd_dir)
        assert "SortMergeJoin" not in get_physical_plan(reservations_df)
        assert_same_rows(reservations_df, expected)


def test_uses_spillable_sort_merge_join_when_hotel_master_exceeds_hash_join_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("nightaudit.operators.joins.HASHED_BYTES_PER_TASK", 1)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "1"):
        assert "SortMergeJoin" in get_physical_plan(
            bookings.reservations_normalised(spark, odd_dir)
        )


@pytest.mark.parametrize("broadcast_limit", ["1", "10m"])
def test_rate_percentiles_partition_count_scales_with_input_size(
    spark, odd_dir, monkeypatch, broadcast_limit
):
    def get_partition_count(bytes_per_task):
        monkeypatch.setattr(layout, "STORED_BYTES_PER_TASK", bytes_per_task)
        plan = get_physical_plan(bookings.approx_rate_percentiles(spark, odd_dir))
        return int(re.search(r"_share#\w+, (\d+)\), REPARTITION_BY_NUM", plan)[1])

    expected = bookings.approx_rate_percentiles(spark, odd_dir).toArrow()
    with setting(spark, BROADCAST_THRESHOLD_KEY, broadcast_limit):
        assert (
            get_partition_count(10)
            > get_partition_count(40)
            > get_partition_count(1_000)
        )
        assert_same_rows(bookings.approx_rate_percentiles(spark, odd_dir), expected)


@pytest.mark.parametrize("broadcast_limit", ["1", "10m"])
def test_booking_pace_skips_per_hotel_aggregation_for_large_inputs(
    spark, odd_dir, monkeypatch, broadcast_limit
):
    expected = bookings.booking_pace(spark, odd_dir).toArrow()
    monkeypatch.setattr(layout, "STORED_BYTES_PER_TASK", 1_000)
    with setting(spark, BROADCAST_THRESHOLD_KEY, broadcast_limit):
        pace_df = bookings.booking_pace(spark, odd_dir)
        assert not re.search(
            r"Keys \[\d+\]: \[hotel_id#|SortMergeJoin", get_physical_plan(pace_df)
        )
        assert_same_rows(pace_df, expected)


@pytest.mark.parametrize(
    "query", [quality.expectation_report, quality.expectation_warnings]
)
def test_sorts_only_candidate_duplicate_payloads(spark, odd_dir, monkeypatch, query):
    expected = query(spark, odd_dir).toArrow()
    monkeypatch.setattr(layout, "STORED_BYTES_PER_TASK", 1_000)
    monkeypatch.setattr(sieve, "SIFT_FROM_BYTES", 0)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "1"):
        report_df = query(spark, odd_dir)
        assert re.search(
            r"xxhash64\(hotel_id#\d+, metric_date#", get_physical_plan(report_df)
        )
        assert "SortMergeJoin" not in get_physical_plan(report_df)
        assert_same_rows(report_df, expected)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_merge_sources_partitions_deletes_without_sorting(
    spark, warehouse, monkeypatch, request, tables
):
    def write_plan_has_sort():
        return (
            "Sort"
            in spark.sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT id, id > 0 FROM range(2)"
            )
            .first()
            .plan
        )

    def spy_on_write(*args):
        sort_flags.append(write_plan_has_sort())
        return write_audited(*args)

    inputs = Inputs(spark, request.getfixturevalue(tables))
    table_name = f"{warehouse.namespace}.split"
    sort_flags = []
    spark.sql(
        f"CREATE TABLE {table_name} (id bigint, _dropped boolean) USING parquet PARTITIONED BY (_dropped)"
    )
    monkeypatch.setattr("nightaudit.sources.warehouse.write_audited", spy_on_write)
    merged = merge_sources(warehouse, inputs, inputs)
    assert sort_flags == [False] * 4
    # Later tables may have many partitions, so they still need the sort to write one file at a time.
    assert write_plan_has_sort()
    assert_same_rows(
        merged.reservations,
        run_sql(sql.build_statement("apply_reservation_changes"), inputs.folder),
    )

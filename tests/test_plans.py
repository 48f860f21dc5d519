"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from nightaudit.jobs.medallion import Medallion
from nightaudit.operators.layout import file_ranges
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.layers import Layers
from nightaudit.plans.questions import hotel_adr_trend
from nightaudit.queries import (
    bookings,
    changes,
    dashboard,
    landing,
    medallion,
    metrics,
    quality,
    questions,
)
from nightaudit.session import setting
from tests.comparison import assert_same_rows, get_physical_plan

LAZY_QUERIES = [
    *(
        bookings.reservations_normalised,
        bookings.channel_mix,
        bookings.approx_rate_percentiles,
    ),
    *(
        changes.kpis_point_in_time,
        dashboard.destination_map,
        dashboard.segment_revenue_share,
    ),
    *(landing.missing_payload_days, landing.infer_landing_schema, metrics.measure_cube),
    *(
        quality.orphan_references,
        questions.morning_board,
        questions.top_hotels_this_week,
    ),
]


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, small_dir, query
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        operator_names = operators(query(spark, small_dir))
    assert not [
        name
        for name in operator_names
        if re.search("Python|Arrow|Pandas|Cartesian|Broadcast", name)
    ]


def test_reservations_are_scanned_only_for_booking_measures(spark, small_dir):
    assert "reservations.parquet" not in get_physical_plan(
        dashboard.revenue_trend(spark, small_dir)
    )
    assert "reservations.parquet" in get_physical_plan(
        dashboard.cancellations_vs_reservations(spark, small_dir)
    )


def test_filters_do_not_reparse_json(spark, small_dir):
    def count_json_parses(df):
        return get_physical_plan(df).count("from_json(")

    # Every body is parsed once. The two fallback parses run only on potentially malformed bodies.
    assert (
        count_json_parses(metrics.measures_filtered(spark, small_dir))
        == count_json_parses(Layers(spark, small_dir).bronze)
        == 3
    )


def test_rollup_partially_deduplicates_before_shuffle_and_pushes_down_status_filter(
    spark, small_dir
):
    rollup_df = medallion.booking_rollup(spark, small_dir)
    operator_names = operators(rollup_df)
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")
    assert operator_names.count("Exchange") == 2
    assert "Not(EqualTo(status,CANCELLED))" in get_physical_plan(rollup_df)


def test_top_hotels_avoids_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in operators(dashboard.top_hotels(spark, small_dir))


def test_gold_query_uses_predicate_pushdown_and_column_pruning(
    spark, warehouse, small_dir
):
    Layers(spark, small_dir).store_gold(warehouse)
    plan = get_physical_plan(
        hotel_adr_trend(HOTEL_KPIS.over(Medallion(warehouse).gold.read()), "H-1")
    )
    assert "EqualTo(hotel_id,H-1)" in plan
    assert "ReadSchema: struct<hotel_id:string,metric_date:date,adr_eur:double>" in plan


def test_stays_are_rebalanced_by_hotel_and_month_before_explode(
    spark, small_dir, monkeypatch
):
    expected_df = bookings.stay_night_revenue(spark, small_dir)
    monkeypatch.setattr("nightaudit.plans.bookings.GATHER_FROM_BYTES", 0)
    nights_df = bookings.stay_night_revenue(spark, small_dir)
    operator_names = operators(nights_df)
    assert operator_names[: operator_names.index("Generate")].count("Exchange") == 3
    assert re.search(
        r"hashpartitioning\(hotel_id#\d+, month#\d+, \d+\), REBALANCE",
        get_physical_plan(nights_df),
    )
    assert_same_rows(nights_df, expected_df)


def test_file_ranges_avoids_sort(spark, small_dir):
    ranges_df = file_ranges(
        Layers(spark, small_dir).inputs.read("reservations"), ["hotel_id", "check_in"]
    )
    assert not [name for name in operators(ranges_df) if "Sort" in name]

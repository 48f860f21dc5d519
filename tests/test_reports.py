"""Tests for reports and alerts against hand-calculated results."""

from __future__ import annotations

from datetime import date

from nightaudit.plans import alerts, bookings, dashboard, questions
from nightaudit.plans.gold import HOTEL_ATTRIBUTES, HOTEL_KPIS
from nightaudit.plans.silver import clean_reservations
from tests.samples import make_df, hotel, reservation, collect_tuples


def make_gold_df(spark, *rows):
    """Build a gold DataFrame for 100-room hotels from (hotel_id, day, rooms_occupied, revenue) tuples."""
    df = make_df(
        spark,
        "hotel_id string, day string, rooms_occupied bigint, daily_revenue_eur double",
        *rows,
    )
    attributes = [f"'same' AS {name}" for name in HOTEL_ATTRIBUTES]
    return df.selectExpr(
        "*", "date(day) AS metric_date", "100 AS rooms_total", *attributes
    )


def test_detects_occupancy_drop_across_year_boundary_but_not_across_gap_or_at_threshold(
    spark,
):
    gold_df = make_gold_df(
        spark,
        *(("falls", "2023-12-31", 80, 0.0), ("falls", "2024-01-01", 60, 0.0)),
        *(("was closed", "2024-01-15", 80, 0.0), ("was closed", "2024-03-15", 10, 0.0)),
        *(
            ("at the limit", "2024-01-15", 70, 0.0),
            ("at the limit", "2024-02-15", 63, 0.0),
        ),
    )
    drops_df = alerts.occupancy_drops(HOTEL_KPIS.over(gold_df))
    assert collect_tuples(drops_df, "hotel_id", "month_start", "drop_pct") == [
        ("falls", date(2024, 1, 1), 25.0)
    ]


def test_ranking_ignores_floating_point_error(spark):
    gold_df = make_gold_df(
        spark,
        ("b", "2024-03-01", 0, 0.1),
        ("b", "2024-03-02", 0, 0.2),
        ("a", "2024-03-01", 0, 0.3),
    )
    assert collect_tuples(
        dashboard.top_hotels(HOTEL_KPIS.over(gold_df), count=1), "hotel_id"
    ) == [("a",)]


def test_trailing_kpis_return_single_null_row_for_empty_window(spark):
    view = HOTEL_KPIS.over(make_gold_df(spark, ("a", "2024-05-07", 1, 1.0)))
    assert collect_tuples(
        questions.compute_trailing_kpis(view, date(2024, 6, 7), days=30)
    ) == [(None, None)]
    assert collect_tuples(
        questions.compute_trailing_kpis(view, date(2024, 6, 7), days=31)
    ) == [(1.0, 1.0)]


def test_revenue_bridge_splits_change_into_volume_and_rate_effects(spark):
    gold_df = make_gold_df(
        spark, ("a", "2024-04-30", 10, 1000.0), ("a", "2024-05-01", 12, 1320.0)
    )
    bridge_df = questions.compute_revenue_bridge(gold_df, date(2024, 6, 7))
    assert collect_tuples(
        bridge_df, "change_eur", "volume_effect_eur", "rate_effect_eur"
    ) == [(320.0, 200.0, 120.0)]


def test_allocates_reservations_across_stay_nights(spark):
    reservations = [
        reservation("two nights"),
        reservation("day use", check_out="2024-03-05", guests=None),
    ]
    assert collect_tuples(
        bookings.aggregate_stay_nights(
            clean_reservations(make_df(spark, "reservations", *reservations))
        )
    ) == [
        ("H-1", date(2024, 3, 5), 2, 2, 300.0),
        ("H-1", date(2024, 3, 6), 1, 2, 100.0),
    ]


def test_booking_pace_counts_reservation_from_booking_date(spark):
    reservations = [
        reservation("a week ahead", booking_ts="2024-02-27 23:00:00"),
        reservation("undated", booking_ts=None),
    ]
    cleaned_df = clean_reservations(make_df(spark, "reservations", *reservations))
    hotels_df = make_df(spark, "hotels", hotel("H-1"))
    pace_df = bookings.booking_pace(cleaned_df, hotels_df, days_ahead=[7, 8])
    assert collect_tuples(
        pace_df, "days_ahead", "reservations_count", "pct_of_final_revenue"
    ) == [(7, 1, 50.0), (8, 0, 0.0)]

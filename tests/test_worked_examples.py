"""End-to-end tests of named queries against hand-calculated results, including boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from nightaudit.queries import bookings, changes, dashboard, quality, questions
from tests.samples import (
    at,
    hotel,
    make_landed_file,
    payload,
    reservation,
    collect_tuples,
    write_tables,
)

MARCH = date(2024, 3, 1)
MARCH_4 = date(2024, 3, 4)
MARCH_5 = date(2024, 3, 5)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables from (hotel_id, day, values) payloads.

    Payloads land one minute apart. By default, the hotel master contains only the hotels they reference.
    """

    def write_inputs(*daily_rows, **table_overrides):
        landed_files = [
            make_landed_file(
                str(minute),
                payload(hotel_id, day, **values),
                f"2024-06-07 00:{minute:02}",
            )
            for minute, (hotel_id, day, values) in enumerate(daily_rows)
        ]
        hotel_master = [hotel(hotel_id) for hotel_id in {row[0] for row in daily_rows}]
        return write_tables(
            tmp_path,
            **{"hotels": hotel_master, "landed_files": landed_files, **table_overrides},
        )

    return write_inputs


def make_revenue_row(hotel_id, day, revenue):
    return hotel_id, day, {"daily_revenue_eur": revenue}


def test_top_hotels_breaks_tie_at_cutoff_by_lowest_hotel_id(spark, tables):
    top_rows = [
        make_revenue_row(f"L{rank:02}", "2024-03-05", 1000 - rank)
        for rank in range(1, 15)
    ]
    data_dir = tables(
        *top_rows,
        make_revenue_row("b", "2024-03-05", 10.004),
        make_revenue_row("a", "2024-03-05", 10.001),
    )
    expected = [*((rank, f"L{rank:02}") for rank in range(1, 15)), (15, "a")]
    assert (
        collect_tuples(dashboard.top_hotels(spark, data_dir), "rank_no", "hotel_id")
        == expected
    )


def test_top_hotels_this_week_covers_monday_through_today(spark, tables):
    daily_rows = [
        make_revenue_row("big", f"2024-06-0{day}", revenue)
        for day, revenue in {2: 9e5, 3: 300, 7: 500, 8: 9e5}.items()
    ]
    data_dir = tables(
        *daily_rows,
        make_revenue_row("small", "2024-06-04", 100),
        hotels=[hotel("big"), hotel("small", rooms=10)],
    )
    assert collect_tuples(
        questions.top_hotels_this_week(spark, data_dir).drop("hotel_name")
    ) == [
        ("portfolio_revpar_eur", 1, "small", 10.0),
        ("portfolio_revpar_eur", 2, "big", 4.0),
        ("total_revenue_eur", 1, "big", 800.0),
        ("total_revenue_eur", 2, "small", 100.0),
    ]


def test_morning_board_baseline_uses_same_weekday_of_previous_four_weeks(spark, tables):
    revenue_by_day = {
        "06-06": 150,
        "06-05": 9e5,
        "05-30": 100,
        "05-09": 300,
        "05-02": 9e5,
    }
    hotel_master = [hotel("H-1"), hotel("silent"), hotel("closed", active=False)]
    data_dir = tables(
        *(
            make_revenue_row("H-1", f"2024-{day}", revenue)
            for day, revenue in revenue_by_day.items()
        ),
        hotels=hotel_master,
    )
    board_rows = collect_tuples(
        questions.morning_board(spark, data_dir),
        "hotel_id",
        "reported",
        "usual_revenue_eur",
        "pct_of_usual",
    )
    assert board_rows == [("H-1", True, 200.0, 75.0), ("silent", False, None, None)]


def test_alert_thresholds_are_exclusive(spark, tables):
    data_dir = tables(
        *(
            make_revenue_row(hotel_id, "2024-03-03", 1000)
            for hotel_id in ("at", "beyond")
        ),
        (
            "at",
            "2024-03-04",
            {"daily_revenue_eur": 850, "nps_score": 50, "cancellations": 30},
        ),
        (
            "beyond",
            "2024-03-10",
            {"daily_revenue_eur": 750, "nps_score": 49.5, "cancellations": 31},
        ),
    )
    assert collect_tuples(questions.alert_revpar_wow(spark, data_dir)) == [
        ("beyond", MARCH_4, 7.5, 10.0, 25.0)
    ]
    assert collect_tuples(questions.alert_low_nps(spark, data_dir)) == [
        ("beyond", MARCH_4, 49.5)
    ]
    assert collect_tuples(questions.alert_cancellations(spark, data_dir)) == [
        ("beyond", date(2024, 3, 10), "Test Inn", 31)
    ]


def test_hotel_is_at_risk_when_nps_or_occupancy_is_below_threshold(spark, tables):
    metrics_by_hotel = {
        "at both": (55, 50),
        "unloved": (54.9, 90),
        "empty": (None, 49),
        "unknown": (None, None),
    }
    daily_rows = [
        (hotel_id, "2024-03-05", {"nps_score": nps, "rooms_occupied": rooms})
        for hotel_id, (nps, rooms) in metrics_by_hotel.items()
    ]
    assert collect_tuples(
        dashboard.at_risk_hotels(spark, tables(*daily_rows)), "hotel_id"
    ) == [("empty",), ("unloved",)]


def test_bookings_on_days_without_a_payload_are_unmatched(spark, tables):
    reservations = [
        reservation("R-1"),
        reservation("R-2", check_in="2024-03-06"),
        reservation("R-3", hotel_id=None),
    ]
    data_dir = tables(
        make_revenue_row("H-1", "2024-03-05", 800), reservations=reservations
    )
    assert collect_tuples(bookings.reservations_cross_check(spark, data_dir)) == [
        (None, MARCH, 0, 0.0, 200.0, 1, 200.0, 1, None),
        ("H-1", MARCH, 1, 800.0, 400.0, 2, 200.0, 1, 0.5),
    ]


def test_orphan_references_suggest_likely_hotel_id(spark, tables):
    data_dir = tables(
        make_revenue_row(" h-1", "2024-03-05", 70),
        hotels=[hotel("H-1")],
        reservations=[
            reservation("R-1"),
            reservation("R-2", hotel_id=None),
            reservation("R-3", hotel_id=None),
        ],
        control_endpoints=[{"hotel_id": "H-2", "endpoint_url": "u", "active": False}],
    )
    assert collect_tuples(quality.orphan_references(spark, data_dir)) == [
        ("control_endpoints", "H-2", 1, None, None),
        ("silver_daily_web_metrics", " h-1", 1, 70.0, "H-1"),
        ("silver_reservations", None, 2, 400.0, None),
    ]


def test_payload_consistency_audit_flags_only_differences_above_tolerance(
    spark, tables
):
    data_dir = tables(
        ("at", "2024-03-05", {"occupancy_rate": 0.501, "daily_revenue_eur": 5001}),
        (
            "beyond",
            "2024-03-05",
            {"occupancy_rate": 0.5011, "daily_revenue_eur": 4998.99},
        ),
        ("no rooms", "2024-03-05", {"rooms_total": 0}),
    )
    assert collect_tuples(
        quality.payload_consistency_audit(spark, data_dir).drop("metric_date")
    ) == [
        ("beyond", "occupancy", 0.5011, 0.5),
        ("beyond", "revenue", 4998.99, 5000.0),
        ("no rooms", "capacity", 0.0, 100.0),
    ]


def test_restatements_compare_first_and_last_payloads(spark, tables):
    reverted_rows = [
        make_revenue_row("undone", "2024-03-05", revenue) for revenue in (1, 2, 1)
    ]
    correction = ("H-1", "2024-03-05", {"daily_revenue_eur": 80, "walkins": None})
    data_dir = tables(
        make_revenue_row("H-1", "2024-03-05", 100), correction, *reverted_rows
    )
    assert collect_tuples(changes.payload_restatements(spark, data_dir)) == [
        (
            "H-1",
            MARCH_5,
            "daily_revenue_eur,walkins",
            at("2024-06-07"),
            at("2024-06-07 00:01"),
            100.0,
            80.0,
            -20.0,
        )
    ]


def test_channel_mix_groups_unknown_channels_as_other(spark, tables):
    unknown_channel_rows = [
        reservation("R-2", channel="tui", adr_eur=None),
        reservation("R-3", channel=None, total_revenue_eur=400),
    ]
    data_dir = tables(
        hotels=[hotel("H-1")], reservations=[reservation("R-1"), *unknown_channel_rows]
    )
    assert collect_tuples(bookings.channel_mix(spark, data_dir)) == [
        (MARCH, "Urban", "DIRECT", 1, 200.0, 100.0, 25.0),
        (MARCH, "Urban", "OTHER", 2, 600.0, 100.0, 75.0),
    ]


def test_computes_weighted_segment_kpis_and_destination_revpar_index(spark, tables):
    data_dir = tables(
        (
            "A",
            "2024-03-05",
            {"rooms_occupied": 30, "adr_eur": 100, "nps_responses": 1, "nps_score": 0},
        ),
        (
            "B",
            "2024-03-05",
            {"rooms_occupied": 10, "adr_eur": 200, "nps_responses": 3, "nps_score": 80},
        ),
        hotels=[hotel("A"), hotel("B", rooms=50)],
    )
    assert collect_tuples(questions.weighted_segment_kpis(spark, data_dir)) == [
        ("Urban", 150.0, 40.0, 125.0, 60.0, 2)
    ]
    revpar_index_df = questions.destination_revpar_index(spark, data_dir)
    assert collect_tuples(
        revpar_index_df, "hotel_id", "others_revpar_eur", "revpar_index"
    ) == [("A", 100.0, 50.0), ("B", 50.0, 200.0)]

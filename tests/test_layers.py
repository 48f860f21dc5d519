"""Tests for the silver and gold layer business rules, with one example per rule."""

from __future__ import annotations

from datetime import date

from nightaudit.plans import gold, silver
from nightaudit.plans.bronze import parse_landed_files
from nightaudit.plans.corrections import get_latest_payloads, compute_point_in_time_kpis
from tests.samples import (
    make_change,
    make_df,
    hotel,
    make_landed_file,
    payload,
    reservation,
    collect_tuples,
)


def build_bronze(spark, *files):
    return parse_landed_files(make_df(spark, "landed_files", *files))


def build_gold(spark, bodies, hotels, reservations=()):
    return gold.clean_gold(
        silver.clean_payloads(
            build_bronze(spark, *(make_landed_file(body, body) for body in bodies))
        ),
        silver.clean_hotels(make_df(spark, "hotels", *hotels)),
        gold.booking_rollup(
            silver.clean_reservations(make_df(spark, "reservations", *reservations))
        ),
    )


def test_clean_hotels_trims_only_spaces_and_keeps_rows_with_warnings(spark):
    hotel_rows = [
        hotel("H-1", hotel_name=" \tInn\xa0 "),
        hotel("h-1", country=None, rooms=0, active=False),
    ]
    hotels_df = silver.clean_hotels(make_df(spark, "hotels", *hotel_rows))
    assert collect_tuples(hotels_df, "hotel_id", "hotel_name") == [
        ("H-1", "\tInn\xa0"),
        ("h-1", "Test Inn"),
    ]


def test_clean_reservations_drops_cancelled_and_invalid_rows(spark):
    valid_rows = [
        reservation("also cancelled"),
        reservation("free", total_revenue_eur=0.0),
        reservation("other channel", channel="KIOSK"),
        reservation("other spelling", status="cancelled"),
        reservation("same day", check_out="2024-03-05"),
    ]
    dropped_rows = [
        reservation("also cancelled", status="CANCELLED", guests=9),
        reservation("no status", status=None),
        reservation("backwards", check_out="2024-03-04"),
        reservation("no such day", check_in="2024-02-30"),
        reservation("greatest version is bad"),
        reservation("greatest version is bad", guests=9, total_revenue_eur=-1.0),
    ]
    cleaned_df = silver.clean_reservations(
        make_df(spark, "reservations", *valid_rows, *dropped_rows)
    )
    assert collect_tuples(cleaned_df, "reservation_id") == [
        (row["reservation_id"],) for row in valid_rows
    ]


def test_silver_keeps_earliest_payload_and_corrections_keep_latest(spark):
    arrival_times = {"b": "05:00", "a": "05:00", "d": "09:00", "c": "09:00"}
    bronze_df = build_bronze(
        spark,
        *(
            make_landed_file(path, payload(), f"2024-03-06 {time}")
            for path, time in arrival_times.items()
        ),
    )
    assert collect_tuples(silver.clean_payloads(bronze_df), "_file_path") == [("a",)]
    assert collect_tuples(
        get_latest_payloads(bronze_df), "_file_path", "deliveries"
    ) == [("d", 4)]


def test_gold_uses_master_data_capacity_and_joins_bookings_on_check_in_date(spark):
    bodies = [payload(rooms_total=1), payload(day="2024-03-06")]
    reservations = [
        reservation("R-1"),
        reservation("R-2"),
        reservation("on a day without payload", check_in="2024-03-04"),
    ]
    gold_df = build_gold(spark, bodies, [hotel("H-1", rooms=300)], reservations)
    columns = (
        "rooms_total",
        "revpar_eur",
        "gop_proxy_eur",
        "booked_revenue_eur",
        "reservations_count",
    )
    assert collect_tuples(gold_df, "metric_date", *columns) == [
        (date(2024, 3, 5), 300, 16.67, 2300.0, 400.0, 2),
        (date(2024, 3, 6), 300, 16.67, 2300.0, 0.0, 0),
    ]


def test_gold_drops_invalid_and_unmatched_hotel_days(spark):
    overrides_by_hotel = {
        "empty": {"occupancy_rate": 0, "daily_revenue_eur": 0},
        "full": {"occupancy_rate": 1},
        "overbooked": {"occupancy_rate": 1.01},
        "refunding": {"daily_revenue_eur": -5},
        "silent on revenue": {"daily_revenue_eur": None},
    }
    payloads = [
        *(
            payload(hotel_id, **overrides)
            for hotel_id, overrides in overrides_by_hotel.items()
        ),
        payload("no rooms"),
        payload("unknown"),
    ]
    gold_df = build_gold(
        spark, payloads, [*map(hotel, overrides_by_hotel), hotel("no rooms", rooms=0)]
    )
    assert collect_tuples(gold_df, "hotel_id", "occupancy_pct") == [
        ("empty", 0.0),
        ("full", 100.0),
    ]


def test_changes_take_effect_on_utc_commit_date(spark):
    days = ["2024-03-04", "2024-03-05", "2024-03-06"]
    payloads_df = silver.clean_payloads(
        build_bronze(spark, *(make_landed_file(day, payload(day=day)) for day in days))
    )
    changes_df = make_df(
        spark,
        "hotel_changes",
        make_change(1, "UPDATE", hotel("H-1", rooms=50), "2024-03-05 23:59:59"),
        make_change(2, "DELETE", {"hotel_id": "H-1"}, "2024-03-06 00:00:00"),
    )
    kpis_df = compute_point_in_time_kpis(
        payloads_df, make_df(spark, "hotels", hotel("H-1")), changes_df
    )
    assert collect_tuples(kpis_df, "metric_date", "change_seq", "revpar_eur") == [
        (date(2024, 3, 4), None, 50.0),
        (date(2024, 3, 5), 1, 100.0),
    ]

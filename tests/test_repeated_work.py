"""Tests that scheduled runs avoid redundant reads and aggregations."""

from __future__ import annotations

from datetime import date

from nightaudit.jobs.medallion import Medallion
from nightaudit.plans import gold
from nightaudit.sources.inputs import Inputs
from tests.samples import (
    hotel,
    make_landed_file,
    payload,
    reservation,
    collect_tuples,
    write_tables,
)


def test_refresh_aggregates_bookings_only_for_newly_reported_dates(
    spark, warehouse, tmp_path, monkeypatch
):
    def spy_booking_rollup(reservations, original_rollup=gold.booking_rollup):
        aggregated_ids.extend(collect_tuples(reservations, "reservation_id"))
        return original_rollup(reservations)

    def refresh(*files):
        medallion.refresh_from(
            Inputs(spark, write_tables(input_dir, landed_files=list(files)))
        )
        return collect_tuples(
            medallion.gold.read(), "metric_date", "reservations_count"
        )

    check_ins = [
        ("march", "2024-03-05"),
        ("march", "2024-03-05"),
        ("april", "2024-04-05"),
        ("undated", None),
    ]
    reservation_rows = [
        reservation(reservation_id, check_in=day, check_out="2024-04-07")
        for reservation_id, day in check_ins
    ]
    input_dir = tmp_path / "in"
    medallion = Medallion(warehouse)
    aggregated_ids = []
    write_tables(input_dir, hotels=[hotel("H-1")], reservations=reservation_rows)
    monkeypatch.setattr(gold, "booking_rollup", spy_booking_rollup)
    assert refresh(make_landed_file("undated", payload(day=None))) == []
    assert refresh(make_landed_file("march", payload())) == [(date(2024, 3, 5), 1)]
    assert refresh(make_landed_file("april", payload(day="2024-04-05"))) == [
        (date(2024, 3, 5), 1),
        (date(2024, 4, 5), 1),
    ]
    assert aggregated_ids == [("march",), ("april",)]

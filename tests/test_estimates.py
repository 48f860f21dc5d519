"""Tests that validate approximate or partly nondeterministic results against exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from nightaudit.queries import sql
from nightaudit.queries.bookings import (
    approx_distinct_bookings,
    approx_rate_percentiles,
)
from nightaudit.queries.medallion import cluster_reservations
from tests.comparison import run_sql
from tests.samples import collect_tuples


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(name, data_dir):
    return run_sql(sql.build_statement(name), data_dir).to_pylist()


def test_approx_distinct_bookings_are_within_five_percent(spark, data_dir):
    country_by_hotel = {
        row["hotel_id"]: row["country"]
        for row in run_exact_query("silver_hotels", data_dir)
    }
    ids_by_group = defaultdict(list)
    for row in run_sql(
        "SELECT * FROM reservations WHERE status <> 'CANCELLED'", data_dir
    ).to_pylist():
        for group in (
            ("hotel", row["hotel_id"]),
            ("country", country_by_hotel.get(row["hotel_id"])),
            ("all", None),
        ):
            ids_by_group[group].append(row["reservation_id"])
    estimates = {
        (grain, value): counts
        for grain, value, *counts in collect_tuples(
            approx_distinct_bookings(spark, data_dir)
        )
    }
    assert estimates == {
        group: [
            len(reservation_ids),
            pytest.approx(len(set(reservation_ids)), rel=0.05, abs=2),
        ]
        for group, reservation_ids in ids_by_group.items()
    }


def test_rate_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    segment_by_hotel = {
        row["hotel_id"]: row["market_segment"]
        for row in run_exact_query("silver_hotels", data_dir)
    }
    rates_by_group = defaultdict(list)
    for row in run_exact_query("silver_reservations", data_dir):
        if row["adr_eur"] is not None:
            rates_by_group[
                segment_by_hotel.get(row["hotel_id"]), row["check_in"].replace(day=1)
            ].append(row["adr_eur"])
    groups = collect_tuples(approx_rate_percentiles(spark, data_dir))
    assert len(groups) == len(rates_by_group)
    for segment, month, row_count, *estimates in groups:
        values = sorted(rates_by_group[segment, month])
        rank_tolerance = 0.005 * row_count + 1
        assert (row_count, estimates) == (len(values), sorted(estimates))
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * row_count
                <= max_rank + rank_tolerance
            )


def test_clustered_files_have_disjoint_key_ranges_and_balanced_row_counts(
    spark, data_dir
):
    def make_sort_key(hotel_id, check_in):
        return hotel_id is not None, hotel_id or "", check_in

    sorted_keys = sorted(
        make_sort_key(row["hotel_id"], row["check_in"])
        for row in run_exact_query("silver_reservations", data_dir)
    )
    file_stats = collect_tuples(cluster_reservations(spark, data_dir))
    files = [
        (file_number, make_sort_key(*bounds[:2]), make_sort_key(*bounds[2:]), row_count)
        for file_number, *bounds, row_count in file_stats
    ]
    assert [file_number for file_number, *_ in files] == list(range(1, len(files) + 1))
    assert len(files) >= 16
    assert sum(row_count for *_, row_count in files) == len(sorted_keys)
    assert all(previous[2] < current[1] for previous, current in pairwise(files))
    max_rows_per_file = 2 * len(sorted_keys) / len(files) + max(
        Counter(sorted_keys).values()
    )
    for _, min_key, max_key, row_count in files:
        assert (
            row_count
            == bisect_right(sorted_keys, max_key) - bisect_left(sorted_keys, min_key)
            <= max_rows_per_file
        )

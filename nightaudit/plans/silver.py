"""Silver layer: hotels, reservations and payloads, deduplicated by key and validated against data quality rules.

Each table has two functions. ``prepare_*`` returns the rows before validation, which a refresh passes to the
warehouse. ``clean_*`` also applies the rules, for plans that do not write tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, substring_index, trim

from nightaudit.functions.dates import parse_date
from nightaudit.operators.dedup import (
    first_per_key,
    first_stored_per_key,
    greatest_per_key,
)
from nightaudit.operators.layout import materialize
from nightaudit.operators.quality import Action, Rule, enforce_rules
from nightaudit.plans.bronze import BRONZE_ONLY_COLUMNS, HOTEL_DAY_KEYS
from nightaudit.sources.writer import TableSpec

# The sales channels that the booking system is expected to report.
KNOWN_CHANNELS = ("DIRECT", "BOOKING", "EXPEDIA", "HOTELBEDS", "TUI", "TRAVEL_AGENT")
ARRIVAL_ORDER = ("landed_at", "_file_path")
IS_BOOKED = "status != 'CANCELLED'"

SILVER_HOTELS = TableSpec(
    "silver_hotels",
    "The hotel master with one row per hotel and trimmed names.",
    cluster_by=("hotel_id",),
    rules=(
        Rule("hotel_id_not_null", "hotel_id IS NOT NULL", Action.FAIL),
        Rule("country_set", "country IS NOT NULL", Action.WARN),
        Rule("rooms_positive", "rooms > 0", Action.WARN),
    ),
)
SILVER_RESERVATIONS = TableSpec(
    "silver_reservations",
    "Reservations that are not cancelled, one row each, with typed dates.",
    cluster_by=("hotel_id", "check_in"),
    spread_by="reservation_id",
    weeks_of="check_in",
    rules=(
        Rule("valid_dates", "check_in <= check_out", Action.DROP),
        Rule("positive_revenue", "total_revenue_eur >= 0", Action.DROP),
        Rule("known_channel", f"channel IN {KNOWN_CHANNELS}", Action.WARN),
    ),
)
SILVER_PAYLOADS = TableSpec(
    "silver_daily_web_metrics",
    "The first payload received for each hotel and day.",
    cluster_by=HOTEL_DAY_KEYS,
    weeks_of="metric_date",
    rules=(
        Rule("hotel_id_set", "hotel_id IS NOT NULL", Action.DROP),
        Rule("metric_date_set", "metric_date IS NOT NULL", Action.DROP),
        Rule("occupancy_range", "occupancy_rate BETWEEN 0 AND 1", Action.WARN),
    ),
)


def prepare_hotels(hotels: DataFrame) -> DataFrame:
    """Deduplicate hotels by id and trim their names."""
    return greatest_per_key(hotels, ["hotel_id"]).withColumn(
        "hotel_name", trim("hotel_name")
    )


def clean_hotels(hotels: DataFrame) -> DataFrame:
    """Return validated ``silver_hotels`` rows."""
    return enforce_rules(prepare_hotels(hotels), SILVER_HOTELS.rules)


def exclude_cancelled(reservations: DataFrame) -> DataFrame:
    """Drop reservations whose status is null or exactly ``CANCELLED``."""
    return reservations.where(IS_BOOKED)


def with_stay_dates(reservations: DataFrame) -> DataFrame:
    """Parse ``check_in`` and ``check_out`` as dates. Invalid values become null."""
    return reservations.withColumns(
        {name: parse_date(col(name)) for name in ("check_in", "check_out")}
    )


def lead_days(check_in: Column) -> Column:
    """Return the number of days from booking to check-in, or null if ``booking_ts`` does not start with a date."""
    return datediff(check_in, parse_date(substring_index("booking_ts", " ", 1)))


def prepare_reservations(
    reservations: DataFrame, ids_are_unique: bool = False
) -> DataFrame:
    """Deduplicate reservations by id and parse their dates. ``ids_are_unique`` skips the deduplication shuffle.

    Cancelled rows are dropped first, so an id with both cancelled and confirmed rows is retained.
    """
    booked = exclude_cancelled(reservations)
    return with_stay_dates(
        booked if ids_are_unique else greatest_per_key(booked, ["reservation_id"])
    )


def clean_reservations(
    reservations: DataFrame, ids_are_unique: bool = False
) -> DataFrame:
    """Return validated ``silver_reservations`` rows."""
    return enforce_rules(
        prepare_reservations(reservations, ids_are_unique), SILVER_RESERVATIONS.rules
    )


def prepare_payloads(
    bronze: DataFrame, order_by: Sequence[Column | str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate bronze by hotel-day, keeping the first row even if a later one corrects it."""
    return first_per_key(bronze.drop(*BRONZE_ONLY_COLUMNS), HOTEL_DAY_KEYS, order_by)


def prepare_materialized_payloads(bronze: DataFrame) -> DataFrame:
    """Like ``prepare_payloads``, for large inputs: materialize the parsed rows once so only duplicates are sorted."""
    return first_stored_per_key(
        materialize(bronze.drop(*BRONZE_ONLY_COLUMNS)), HOTEL_DAY_KEYS, ARRIVAL_ORDER
    )


def clean_payloads(bronze: DataFrame) -> DataFrame:
    """Return validated ``silver_daily_web_metrics`` rows."""
    return enforce_rules(prepare_payloads(bronze), SILVER_PAYLOADS.rules)


def filter_keyed_payloads(bronze: DataFrame) -> DataFrame:
    """Return all bronze rows with a non-null ``hotel_id`` and ``metric_date``, including duplicates."""
    return enforce_rules(bronze.drop(*BRONZE_ONLY_COLUMNS), SILVER_PAYLOADS.rules)

"""Gold layer: the hotel-day fact table that all measures are computed from."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nightaudit.functions import kpis
from nightaudit.operators.joins import should_use_hash_join
from nightaudit.operators.metrics import MetricDefinition
from nightaudit.operators.quality import Action, Rule, enforce_rules
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, PAYLOAD_COLUMNS
from nightaudit.sources.writer import TableSpec

GOLD = TableSpec(
    "gold_hotel_daily_kpis",
    "Occupancy, rates, revenue, guest score, bookings and estimated profit for each hotel and day.",
    cluster_by=HOTEL_DAY_KEYS,
    rules=(
        Rule("revpar_non_neg", "revpar_eur >= 0", Action.DROP),
        Rule("occupancy_pct_range", "occupancy_pct BETWEEN 0 AND 100", Action.DROP),
    ),
    properties={"quality": "gold"},
)
HOTEL_KPIS = MetricDefinition.from_file(Path(__file__).with_name("hotel_kpis.toml"))

HOTEL_ATTRIBUTES = ("hotel_name", "country", "destination", "market_segment", "stars")
BOOKING_TOTALS = ("booked_revenue_eur", "reservations_count")
GOLD_COLUMNS = (
    *HOTEL_DAY_KEYS,
    *HOTEL_ATTRIBUTES,
    "rooms_total",
    "rooms_occupied",
    "occupancy_pct",
    "adr_eur",
    "daily_revenue_eur",
    "revpar_eur",
    "walkins",
    "cancellations",
    "nps_responses",
    "nps_score",
    *BOOKING_TOTALS,
    "gop_proxy_eur",
)
LINEAGE_COLUMNS = ("_file_path", "landed_at", "_run_id")


def booking_rollup(reservations: DataFrame) -> DataFrame:
    """Aggregate cleaned reservations per hotel and check-in date, attributing the whole stay to that date.

    Reservation ids are unique, so a plain count equals the distinct count and avoids a second shuffle.
    """
    return reservations.groupBy("hotel_id", expr("check_in AS metric_date")).agg(
        expr("sum(total_revenue_eur) AS booked_revenue_eur"),
        expr("count(reservation_id) AS reservations_count"),
        expr("avg(adr_eur) AS avg_booking_adr_eur"),
    )


def with_kpis(hotel_days: DataFrame) -> DataFrame:
    """Add KPI columns to payloads already enriched with the hotel's ``rooms`` and ``market_segment``.

    The room count from the hotel dimension overrides the capacity reported in the payload.
    """
    revenue = col("daily_revenue_eur")
    rooms = col("rooms")
    return hotel_days.withColumns(
        {
            "rooms_total": rooms,
            "occupancy_pct": kpis.occupancy_pct(col("occupancy_rate")),
            "revpar_eur": kpis.revpar(revenue, rooms),
            "gop_proxy_eur": kpis.gop_proxy(revenue, col("market_segment")),
        }
    )


def compute_hotel_day_kpis(payloads: DataFrame, hotels: DataFrame) -> DataFrame:
    """Enrich payloads with hotel attributes and KPIs. With one payload per hotel-day, the join has no hot keys."""
    attributes = hotels.selectExpr("hotel_id", *HOTEL_ATTRIBUTES, "rooms")
    if should_use_hash_join(attributes):
        attributes = attributes.hint("shuffle_hash")
    return with_kpis(payloads.join(attributes, "hotel_id", "left"))


def prepare_gold(
    payloads: DataFrame, hotels: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Build gold rows from silver payloads, silver hotels and a ``booking_rollup``, without applying quality rules.

    Bookings are joined first, while both sides are still partitioned by hotel-day. When a query reads no booking
    column, Spark eliminates that join and never scans the reservations.
    """
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in payloads.columns]
    reported = payloads.selectExpr(*PAYLOAD_COLUMNS, *lineage_columns)
    with_bookings = reported.join(
        bookings.selectExpr(*HOTEL_DAY_KEYS, *BOOKING_TOTALS),
        list(HOTEL_DAY_KEYS),
        "left",
    )
    return compute_hotel_day_kpis(
        with_bookings.fillna(0, list(BOOKING_TOTALS)), hotels
    ).selectExpr(*GOLD_COLUMNS, *lineage_columns)


def clean_gold(
    payloads: DataFrame, hotels: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return validated ``gold_hotel_daily_kpis`` rows. Payloads of unknown hotels have null RevPAR and are dropped."""
    return enforce_rules(prepare_gold(payloads, hotels, bookings), GOLD.rules)

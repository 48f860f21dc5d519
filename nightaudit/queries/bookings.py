"""Views and analyses of the reservations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators.access import AccessPolicy
from nightaudit.plans import bookings
from nightaudit.plans.layers import Layers
from nightaudit.plans.silver import exclude_cancelled
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec

REGIONAL_ACCESS_POLICY = AccessPolicy(
    row_filter="country IN ('XA', 'XB')", shown_when={"guests": "country = 'XA'"}
)
MASKED_RESERVATIONS = TableSpec(
    "masked_reservations", "The reservations that a regional reader may see."
)


def reservations_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reservations with normalised statuses and hotel attributes, excluding all cancelled variants."""
    layers = Layers(spark, data_dir)
    return bookings.normalise_reservations(
        layers.inputs.read("reservations"), layers.hotels
    )


def masked_reservations(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    policy: AccessPolicy = REGIONAL_ACCESS_POLICY,
) -> DataFrame:
    """Write a copy of the cleaned reservations with the policy's row filter and column masks applied."""
    layers = Layers(spark, data_dir)
    masked = bookings.apply_reservation_policy(
        layers.reservations, layers.hotels, policy
    )
    return Warehouse.shared(spark, namespace).table(MASKED_RESERVATIONS).replace(masked)


def reservations_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and booked revenue per hotel and month, including bookings with no matching gold row."""
    layers = Layers(spark, data_dir)
    return bookings.reconcile_revenue(layers.gold, layers.bookings)


def stay_night_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked rooms, guests and revenue per hotel and night, allocating each stay across its nights."""
    return bookings.aggregate_stay_nights(Layers(spark, data_dir).reservations)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market segment's monthly bookings and revenue by sales channel."""
    layers = Layers(spark, data_dir)
    return bookings.channel_mix(layers.reservations, layers.hotels)


def booking_pace(
    spark: SparkSession,
    data_dir: str,
    days_ahead: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Return cumulative bookings per market segment and check-in month at each lead time in ``days_ahead``."""
    layers = Layers(spark, data_dir)
    return bookings.booking_pace(layers.reservations, layers.hotels, days_ahead)


def approx_distinct_bookings(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write a sketch of each hotel's raw reservations and estimate distinct counts per hotel, country and overall."""
    layers = Layers(spark, data_dir)
    sketches = bookings.booking_sketches(
        exclude_cancelled(layers.inputs.read("reservations"))
    )
    stored_sketches = (
        Warehouse.shared(spark, namespace)
        .table(bookings.BOOKING_SKETCHES)
        .replace(sketches)
    )
    return bookings.estimate_distinct_bookings(stored_sketches, layers.hotels)


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of booked nightly rates per market segment and check-in month."""
    layers = Layers(spark, data_dir)
    return bookings.estimate_rate_percentiles(layers.reservations, layers.hotels)

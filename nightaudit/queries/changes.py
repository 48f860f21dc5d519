"""Change data capture (CDC) and payload correction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs import change_capture
from nightaudit.plans import corrections, gold, silver
from nightaudit.plans.layers import Layers
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Warehouse


def apply_reservation_changes(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the reservations snapshot, merge the CDC inserts, updates and deletes, and return the result."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.shared(spark, namespace).table(
        change_capture.CURRENT_RESERVATIONS
    )
    return change_capture.merge_into_current(
        table, change_capture.RESERVATIONS, inputs, inputs
    )


def apply_hotel_changes(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Merge the hotel change log into an SCD Type 2 table holding each hotel's current and historical versions."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.shared(spark, namespace).table(change_capture.HOTEL_VERSIONS)
    return change_capture.merge_into_history(
        table, change_capture.HOTELS, inputs, inputs
    )


def gold_after_changes(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Build the gold table from the snapshots, then apply the hotel and reservation change logs."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.shared(spark, namespace)
    payloads = warehouse.table(silver.SILVER_PAYLOADS).replace(
        silver.prepare_payloads(layers.bronze)
    )
    warehouse.table(gold.GOLD).replace(
        gold.prepare_gold(payloads, layers.hotels, layers.bookings)
    )
    return change_capture.update_gold_from_logs(warehouse, layers.inputs).select(
        *gold.GOLD_COLUMNS
    )


def kpis_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RevPAR and the profit proxy per hotel-day, using the room count and segment in effect on that day."""
    layers = Layers(spark, data_dir)
    hotels = layers.inputs.read("hotels")
    changes = layers.inputs.read("hotel_changes")
    return corrections.compute_point_in_time_kpis(layers.payloads, hotels, changes)


def latest_payload_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payload for each hotel-day, so corrections supersede the original payloads."""
    return corrections.get_latest_payloads(Layers(spark, data_dir).bronze)


def payload_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel-days whose silver values were restated by a later payload."""
    return corrections.find_restatements(Layers(spark, data_dir).bronze)

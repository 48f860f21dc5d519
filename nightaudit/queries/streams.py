"""Streaming queries. Each one processes all available input and returns the table it maintains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs.medallion import Medallion
from nightaudit.jobs.replay import replay_runs, scheduled_run_times
from nightaudit.plans.bronze import parse_landed_files, extract_hotel_day_keys
from nightaudit.plans.gold import GOLD_COLUMNS
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Warehouse
from nightaudit.streaming.booking_rollup import maintain_booking_rollup
from nightaudit.streaming.corrected_gold import maintain_corrected_gold
from nightaudit.streaming.dedup import (
    DEDUPLICATED_PAYLOADS,
    deduplicate_resends,
    count_resends,
)
from nightaudit.streaming.monitor import monitor_feed
from nightaudit.streaming.segment_kpis import maintain_segment_kpis


def stream_corrected_gold(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Upsert the payload stream into gold, so corrections overwrite earlier values."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.shared(spark, namespace)
    medallion = Medallion(warehouse)
    fingerprint = inputs.stamp("hotels", "reservations")
    medallion.refresh_hotels(inputs.read("hotels"), fingerprint)
    medallion.refresh_reservations(inputs.read("reservations"), fingerprint)
    return maintain_corrected_gold(warehouse, inputs.stream("landed_files")).select(
        *GOLD_COLUMNS
    )


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, run_interval: timedelta = timedelta(weeks=4)
) -> DataFrame:
    """Deduplicate payloads resent within an hour and return received and retained counts per hotel-day."""
    landed_files = Inputs(spark, data_dir).read("landed_files")
    sink = Warehouse.shared(spark).table(DEDUPLICATED_PAYLOADS)
    # Hotel-day state is only evicted between micro-batches, so replay the backlog as one batch per arrival interval.
    for _, files in replay_runs(
        landed_files, scheduled_run_times(landed_files, run_interval), batch_bytes=None
    ):
        deduplicate_resends(parse_landed_files(files), sink)
    return count_resends(extract_hotel_day_keys(landed_files), sink.read())


def stream_booking_rollup(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Incrementally update booked revenue per hotel and check-in date from the reservation CDC stream."""
    inputs = Inputs(spark, data_dir)
    snapshot = inputs.read("reservations")
    changes = inputs.stream("reservation_changes")
    return maintain_booking_rollup(
        Warehouse.shared(spark, namespace), snapshot, changes
    )


def stream_segment_kpis(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Incrementally update revenue, occupancy and RevPAR per market segment and day as payloads arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.shared(spark, namespace)
    Medallion(warehouse).refresh_hotels(inputs.read("hotels"), inputs.stamp("hotels"))
    return maintain_segment_kpis(warehouse, inputs.stream("landed_files"))


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Track hourly ingestion volume, errors and latency as files arrive."""
    return monitor_feed(
        Warehouse.shared(spark, namespace),
        Inputs(spark, data_dir).stream("landed_files"),
    )

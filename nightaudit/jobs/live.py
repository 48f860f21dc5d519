"""Entry points for streaming jobs that read the raw tables and a warehouse's refreshed bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightaudit.plans.bronze import BRONZE, BRONZE_PROBLEMS, parse_landed_files
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Warehouse
from nightaudit.streaming.booking_rollup import maintain_booking_rollup
from nightaudit.streaming.corrected_gold import maintain_corrected_gold
from nightaudit.streaming.dedup import DEDUPLICATED_PAYLOADS, deduplicate_resends
from nightaudit.streaming.ingest import append_parse_errors
from nightaudit.streaming.monitor import monitor_feed
from nightaudit.streaming.segment_kpis import maintain_segment_kpis


def _update_corrected_gold(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    return maintain_corrected_gold(warehouse, inputs.stream("landed_files"), rebuild)


def _update_segment_kpis(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    return maintain_segment_kpis(warehouse, inputs.stream("landed_files"), rebuild)


def _update_booking_rollup(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    snapshot_df = inputs.read("reservations")
    change_stream = inputs.stream("reservation_changes")
    return maintain_booking_rollup(warehouse, snapshot_df, change_stream, rebuild)


def _update_feed_health(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    return monitor_feed(warehouse, inputs.stream("landed_files"), rebuild)


def _update_deduplicated_payloads(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    deduped_table = warehouse.table(DEDUPLICATED_PAYLOADS)
    # Use one micro-batch per run: files may not be in arrival order, and the watermark would drop older ones as late.
    deduplicate_resends(
        parse_landed_files(inputs.stream("landed_files", batch_bytes=None)),
        deduped_table,
        rebuild=rebuild,
    )
    return deduped_table.read()


def _update_bronze_problems(
    warehouse: Warehouse, inputs: Inputs, rebuild: bool
) -> DataFrame:
    """Update the parse error table. It is rebuilt if and only if bronze is rebuilt, regardless of ``rebuild``."""
    errors_table = warehouse.table(BRONZE_PROBLEMS)
    append_parse_errors(warehouse.table(BRONZE), errors_table)
    return errors_table.read()


LIVE_TABLES = {
    "corrected-gold": _update_corrected_gold,
    "segment-kpis": _update_segment_kpis,
    "booking-rollup": _update_booking_rollup,
    "feed-health": _update_feed_health,
    "without-resends": _update_deduplicated_payloads,
    "bronze-problems": _update_bronze_problems,
}

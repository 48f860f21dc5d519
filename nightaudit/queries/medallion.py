"""Queries that build the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs.daily import run_daily_job
from nightaudit.jobs.medallion import Medallion
from nightaudit.jobs.replay import replay_runs
from nightaudit.operators.layout import file_ranges, estimate_file_count
from nightaudit.operators.sequences import with_row_number
from nightaudit.plans import bronze, gold, silver
from nightaudit.plans.layers import Layers
from nightaudit.plans.questions import HEADLINE_ALIASES
from nightaudit.queries.defaults import AS_OF, HISTORY_DAYS
from nightaudit.session import scratch_folder
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.service import RecordedService
from nightaudit.sources.warehouse import Warehouse
from nightaudit.streaming.ingest import (
    build_added_column_report,
    append_parse_errors,
    ingest_files,
)

MARCH, MAY, JUNE = (datetime(2024, month, 1, tzinfo=UTC) for month in (3, 5, 6))


def daily_performance_job(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    landing_dir: str | None = None,
    as_of: date = AS_OF,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Run the full daily pipeline against the recorded service and return the portfolio's headline KPIs."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.shared(spark, namespace)
    service = RecordedService(inputs.read("endpoint_responses"))
    landing_dir = landing_dir or scratch_folder(spark, "landing")
    run_summary = run_daily_job(
        inputs, service, warehouse, landing_dir, as_of, history_days
    )
    return run_summary.select(*HEADLINE_ALIASES.values())


def bronze_web_metrics(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Stream landed files into bronze as one typed row per file, with its source path and arrival time."""
    table = Warehouse.shared(spark, namespace).table(bronze.BRONZE)
    ingest_files(Inputs(spark, data_dir).stream("landed_files"), table)
    return table.read().select(*bronze.BRONZE_COLUMNS)


def rescue_bad_payloads(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Ingest landed files into bronze and write the raw text of unparseable files and fields to an error table."""
    warehouse = Warehouse.shared(spark, namespace)
    bronze_table = warehouse.table(bronze.BRONZE)
    error_table = warehouse.table(bronze.BRONZE_PROBLEMS)
    ingest_files(Inputs(spark, data_dir).stream("landed_files"), bronze_table)
    append_parse_errors(bronze_table, error_table)
    return error_table.read()


def ingest_with_new_columns(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = (MARCH, MAY)
) -> DataFrame:
    """Replay landed files in successive runs and report the columns added to bronze by schema evolution."""
    table = Warehouse.shared(spark).table(bronze.BRONZE)
    for run_id, files in replay_runs(
        Inputs(spark, data_dir).read("landed_files"), run_times
    ):
        ingest_files(files, table, run_id)
    return build_added_column_report(table.read())


def silver_hotels(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the deduplicated hotel master to silver with trimmed names, applying its three quality rules."""
    inputs = Inputs(spark, data_dir)
    medallion = Medallion(Warehouse.shared(spark, namespace))
    return medallion.refresh_hotels(inputs.read("hotels"))


def silver_reservations(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write deduplicated, non-cancelled reservations to silver with parsed dates, applying three quality rules."""
    inputs = Inputs(spark, data_dir)
    medallion = Medallion(Warehouse.shared(spark, namespace))
    return medallion.refresh_reservations(inputs.read("reservations"))


def silver_daily_web_metrics(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Stream landed files through bronze into silver, keeping the first payload for each hotel-day."""
    inputs = Inputs(spark, data_dir)
    medallion = Medallion(Warehouse.shared(spark, namespace))
    payloads = medallion.refresh_payloads(inputs.stream("landed_files"))
    return payloads.select(*bronze.PAYLOAD_COLUMNS, *bronze.AUDIT_COLUMNS)


def booking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked revenue, reservation count and average rate per hotel and check-in date."""
    return Layers(spark, data_dir).bookings


def gold_hotel_daily_kpis(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the hotel-day fact table: occupancy, ADR, RevPAR, NPS, bookings and the profit proxy."""
    return (
        Layers(spark, data_dir)
        .store_gold(Warehouse.shared(spark, namespace))
        .select(*gold.GOLD_COLUMNS)
    )


def medallion_full_refresh(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Rebuild all five tables from every landed file and return their checked, dropped and retained row counts."""
    medallion = Medallion(Warehouse.shared(spark, namespace))
    medallion.refresh_from(Inputs(spark, data_dir), full=True)
    return medallion.row_accounts()


def medallion_incremental_refresh(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = (MARCH, JUNE)
) -> DataFrame:
    """Replay landed files in incremental refreshes and return gold with the run that first loaded each row."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.shared(spark)
    for run_id, files in replay_runs(inputs.read("landed_files"), run_times):
        Medallion(warehouse).refresh_from(inputs, files, run_id=run_id)
    return (
        warehouse.table(gold.GOLD)
        .read()
        .selectExpr(*gold.GOLD_COLUMNS, "_run_id AS first_run")
    )


def cluster_reservations(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    keys: Sequence[str] = ("hotel_id", "check_in"),
    min_files: int = 32,
) -> DataFrame:
    """Write the cleaned reservations range-partitioned by ``keys`` and return each output file's key range."""
    layers = Layers(spark, data_dir)
    num_files = max(min_files, estimate_file_count(layers.inputs.read("reservations")))
    spec = replace(
        silver.SILVER_RESERVATIONS,
        cluster_by=tuple(keys),
        spread_by=None,
        weeks_of=None,
        files=num_files,
    )
    clustered = (
        Warehouse.shared(spark, namespace).table(spec).replace(layers.reservations)
    )
    return with_row_number(
        file_ranges(clustered, keys), ["lowest"], "file_no"
    ).selectExpr(
        "file_no",
        *(f"lowest.{key} AS min_{key}" for key in keys),
        *(f"highest.{key} AS max_{key}" for key in keys),
        "row_count",
    )

"""Queries that inspect, archive and export landing zone files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightaudit.functions.dates import Period
from nightaudit.jobs.exports import archive_payloads, export_payloads
from nightaudit.operators.json_fields import infer_fields
from nightaudit.operators.layout import use_all_cores
from nightaudit.plans import fanout, landing
from nightaudit.plans.layers import Layers
from nightaudit.queries.defaults import AS_OF, HISTORY_DAYS
from nightaudit.session import scratch_folder
from nightaudit.sources.inputs import Inputs


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, day count and total bytes for each hotel's landing directory."""
    return landing.inventory(Inputs(spark, data_dir).read("landed_files"))


def landing_path_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files whose path does not match the expected layout or the payload's hotel and date."""
    return landing.misplaced_files(Layers(spark, data_dir).bronze)


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the landed payloads, with its inferred type and how often it is present and populated."""
    return infer_fields(
        use_all_cores(Inputs(spark, data_dir).read("landed_files"), "file_path"), "body"
    )


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid payloads as JSON files, read them back with schema inference, and aggregate per hotel."""
    records = archive_payloads(
        Inputs(spark, data_dir).read("landed_files"), scratch_folder(spark, "archive")
    )
    return landing.records_per_hotel(records)


def payload_json_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export cleaned payloads as date-partitioned JSON Lines, including null fields, and return the lines."""
    return export_payloads(
        Layers(spark, data_dir).payloads, root or scratch_folder(spark, "export")
    )


def missing_payload_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the date ranges in the lookback window for which an active endpoint has no usable payload."""
    layers = Layers(spark, data_dir)
    period = Period.days_before(as_of, history_days)
    return fanout.payload_gaps(
        layers.inputs.read("control_endpoints"), layers.bronze, period
    )

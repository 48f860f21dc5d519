"""Data quality rule reports, plus cross-row and cross-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators.layout import is_large, materialize
from nightaudit.plans import audits, silver
from nightaudit.plans.layers import Layers
from nightaudit.sources.warehouse import Warehouse


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed row counts for each of the eleven quality rules."""
    return audits.count_rule_results(
        _build_checked_tables(Layers(spark, data_dir), parse_once=True)
    )


def expectation_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a warning rule but are retained in silver."""
    return audits.get_rule_warnings(
        _build_checked_tables(Layers(spark, data_dir), parse_once=False)
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Quarantine the rows that quality rules drop from silver or gold, and return them with the violated rules."""
    quarantined = audits.get_quarantined_rows(
        _build_checked_tables(Layers(spark, data_dir), parse_once=True)
    )
    return (
        Warehouse.shared(spark, namespace)
        .table(audits.QUARANTINE)
        .replace(quarantined)
        .drop("row_json")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced hotel IDs missing from the hotel master, with the affected revenue and a suggested match."""
    layers = Layers(spark, data_dir)
    hotels = layers.inputs.read("hotels")
    endpoints = layers.inputs.read("control_endpoints")
    return audits.find_orphan_hotel_ids(
        hotels, layers.reservations, layers.payloads, endpoints
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and whether their rows are exact duplicates or conflicting versions."""
    layers = Layers(spark, data_dir)
    return audits.duplicate_keys(
        layers.inputs.read("hotels"), layers.inputs.read("reservations"), layers.bronze
    )


def payload_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel-days whose capacity, occupancy or revenue contradicts the hotel master or other payload fields."""
    layers = Layers(spark, data_dir)
    return audits.find_inconsistencies(layers.payloads, layers.hotels)


def _build_checked_tables(
    layers: Layers, parse_once: bool
) -> list[audits.CheckedTable]:
    """Build the tables to validate, materializing the payloads if the input is large.

    ``parse_once`` also materializes small inputs, for reports that read the payloads for both silver and gold.
    """
    if is_large(layers.inputs.read("landed_files")):
        payloads = silver.prepare_materialized_payloads(layers.bronze)
    elif parse_once:
        payloads = materialize(silver.prepare_payloads(layers.bronze))
    else:
        payloads = silver.prepare_payloads(layers.bronze)
    hotels = layers.inputs.read("hotels")
    reservations = layers.inputs.read("reservations")
    return audits.build_checked_tables(payloads, hotels, reservations)

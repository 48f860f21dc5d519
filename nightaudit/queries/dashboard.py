"""Queries for the individual dashboard datasets and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs.dashboard import refresh_dashboard
from nightaudit.plans import dashboard
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.layers import Layers, Source, resolve_metric_view
from nightaudit.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write gold, refresh all 15 datasets from that version, and return each dataset's row count and revenue."""
    warehouse = Warehouse.shared(spark, namespace)
    return refresh_dashboard(
        warehouse, HOTEL_KPIS.over(Layers(spark, data_dir).store_gold(warehouse))
    )


def kpi_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio revenue, occupancy, RevPAR, ADR, NPS and the profit proxy."""
    return dashboard.kpi_counters(resolve_metric_view(spark, source))


def revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio revenue per day."""
    return dashboard.revenue_trend(resolve_metric_view(spark, source))


def occupancy_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity-weighted portfolio occupancy per day."""
    return dashboard.occupancy_trend(resolve_metric_view(spark, source))


def revpar_vs_adr(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity-weighted RevPAR and average ADR per day."""
    return dashboard.revpar_vs_adr(resolve_metric_view(spark, source))


def top_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 15 hotels by revenue."""
    return dashboard.top_hotels(resolve_metric_view(spark, source))


def segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headline KPIs per market segment."""
    return dashboard.segment_summary(resolve_metric_view(spark, source))


def occupancy_by_destination(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity-weighted occupancy per destination."""
    return dashboard.occupancy_by_destination(resolve_metric_view(spark, source))


def segment_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market segment's share of revenue."""
    return dashboard.segment_revenue_share(resolve_metric_view(spark, source))


def segment_revpar_adr(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity-weighted RevPAR and average ADR per market segment."""
    return dashboard.segment_revpar_adr(resolve_metric_view(spark, source))


def adr_vs_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hotel's ADR, occupancy, revenue and segment."""
    return dashboard.adr_vs_occupancy(resolve_metric_view(spark, source))


def segment_revpar_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity-weighted RevPAR per market segment and day."""
    return dashboard.segment_revpar_trend(resolve_metric_view(spark, source))


def operations_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio cancellations and NPS."""
    return dashboard.operations_counters(resolve_metric_view(spark, source))


def cancellations_vs_reservations(spark: SparkSession, source: Source) -> DataFrame:
    """Return reported cancellations and arriving reservations per day."""
    return dashboard.cancellations_vs_reservations(resolve_metric_view(spark, source))


def nps_by_hotel(spark: SparkSession, source: Source) -> DataFrame:
    """Return all hotels ranked by NPS, lowest first."""
    return dashboard.nps_by_hotel(resolve_metric_view(spark, source))


def at_risk_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Return hotels with NPS below 55 or occupancy below 50%."""
    return dashboard.at_risk_hotels(resolve_metric_view(spark, source))


def destination_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's hotel count, revenue, RevPAR and coordinates."""
    layers = Layers(spark, data_dir)
    return dashboard.destination_map(
        layers.kpis, layers.inputs.read("destinations_geo")
    )

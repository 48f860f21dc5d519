"""Queries that evaluate the metric view's twelve measures at different grains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.layers import Layers, Source, resolve_metric_view
from nightaudit.sources.metric_store import open_metrics, publish_metrics
from nightaudit.sources.warehouse import Warehouse

UPSCALE_SPRING_FILTER = "country IN ('XA', 'XB', 'XC') AND stars >= 4 AND metric_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'"


def publish_metric_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write gold, publish the metric view over it, and evaluate every published measure at the portfolio level."""
    warehouse = Warehouse.shared(spark, namespace)
    Layers(spark, data_dir).store_gold(warehouse)
    publish_metrics(warehouse, HOTEL_KPIS)
    return open_metrics(warehouse, HOTEL_KPIS.name).measure()


def measures_by_grain(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("country", "market_segment", "stars"),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return the selected measures (all by default), grouped by the given dimensions."""
    return resolve_metric_view(spark, source).measure(*measures, by=by)


def measures_filtered(
    spark: SparkSession,
    source: Source,
    where: str = UPSCALE_SPRING_FILTER,
    by: Sequence[str] = ("destination", "metric_date"),
) -> DataFrame:
    """Return all measures for hotel-days matching a dimension filter, grouped by destination and day by default."""
    return resolve_metric_view(spark, source).where(where).measure(by=by)


def measure_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return a cube of all measures over month, country and segment, with subtotals for drill-down."""
    view = resolve_metric_view(spark, source).with_dimensions(
        month_start="trunc(metric_date, 'month')"
    )
    return view.cube(by=["month_start", "country", "market_segment"])

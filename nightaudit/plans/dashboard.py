"""Datasets for the dashboard's overview, segments and operations tabs. Each reads only the metric view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightaudit.functions.numbers import percent, round_for_comparison
from nightaudit.operators.metrics import MetricView
from nightaudit.operators.sequences import with_row_number, top_rows

HEADLINE_MEASURES = (
    "total_revenue_eur",
    "portfolio_occupancy_pct",
    "portfolio_revpar_eur",
    "avg_adr_eur",
    "avg_nps_score",
    "total_gop_proxy_eur",
)
HOTEL_DIMENSIONS = ("hotel_id", "hotel_name", "market_segment")


def kpi_counters(view: MetricView) -> DataFrame:
    """Return the six headline KPIs for the whole portfolio."""
    return view.measure(*HEADLINE_MEASURES)


def revenue_trend(view: MetricView) -> DataFrame:
    """Return reported revenue per day."""
    return view.measure("total_revenue_eur", by=["metric_date"])


def occupancy_trend(view: MetricView) -> DataFrame:
    """Return occupancy (occupied / available rooms) per day."""
    return view.measure("portfolio_occupancy_pct", by=["metric_date"])


def revpar_vs_adr(view: MetricView) -> DataFrame:
    """Return pooled RevPAR and mean ADR per day. The gap reflects revenue lost to unsold rooms."""
    return view.measure("portfolio_revpar_eur", "avg_adr_eur", by=["metric_date"])


def top_hotels(view: MetricView, count: int = 15) -> DataFrame:
    """Return the top hotels by revenue, comparing to the nearest cent and breaking ties by hotel id."""
    hotels = view.measure("total_revenue_eur", by=["hotel_id", "hotel_name"])
    return top_rows(
        hotels,
        [round_for_comparison("total_revenue_eur", 2).desc(), "hotel_id"],
        count,
        "rank_no",
    )


def segment_summary(view: MetricView) -> DataFrame:
    """Return the six headline KPIs per market segment."""
    return view.measure(*HEADLINE_MEASURES, by=["market_segment"])


def occupancy_by_destination(view: MetricView) -> DataFrame:
    """Return occupancy (occupied / available rooms) per destination."""
    return view.measure("portfolio_occupancy_pct", by=["destination"])


def segment_revenue_share(view: MetricView) -> DataFrame:
    """Return each market segment's revenue and its percentage of portfolio revenue."""
    segments = view.measure("total_revenue_eur", by=["market_segment"])
    portfolio_revenue = segments.agg(F.sum("total_revenue_eur")).scalar()
    return segments.withColumn(
        "revenue_share_pct", percent(col("total_revenue_eur"), portfolio_revenue)
    )


def segment_revpar_adr(view: MetricView) -> DataFrame:
    """Return pooled RevPAR and mean ADR per market segment."""
    return view.measure("portfolio_revpar_eur", "avg_adr_eur", by=["market_segment"])


def adr_vs_occupancy(view: MetricView) -> DataFrame:
    """Return ADR, occupancy and revenue per hotel for a scatter chart."""
    return view.measure(
        "avg_adr_eur",
        "portfolio_occupancy_pct",
        "total_revenue_eur",
        by=HOTEL_DIMENSIONS,
    )


def segment_revpar_trend(view: MetricView) -> DataFrame:
    """Return pooled RevPAR per market segment and day."""
    return view.measure("portfolio_revpar_eur", by=["market_segment", "metric_date"])


def operations_counters(view: MetricView) -> DataFrame:
    """Return the portfolio's reported cancellations and mean NPS."""
    return view.measure("total_cancellations", "avg_nps_score")


def cancellations_vs_reservations(view: MetricView) -> DataFrame:
    """Return reported cancellations and reservations checking in per day."""
    return view.measure("total_cancellations", "total_reservations", by=["metric_date"])


def nps_by_hotel(view: MetricView) -> DataFrame:
    """Rank all hotels by mean NPS in ascending order, with nulls last."""
    hotels = view.measure("avg_nps_score", by=HOTEL_DIMENSIONS)
    return with_row_number(
        hotels,
        [round_for_comparison("avg_nps_score").asc_nulls_last(), "hotel_id"],
        "rank_no",
    )


def at_risk_hotels(
    view: MetricView, nps_below: float = 55, occupancy_below: float = 50
) -> DataFrame:
    """Return hotels whose NPS or occupancy is below the corresponding threshold."""
    hotels = view.measure(
        "avg_nps_score", "portfolio_occupancy_pct", by=HOTEL_DIMENSIONS
    )
    return hotels.where(
        (round_for_comparison("avg_nps_score") < nps_below)
        | (round_for_comparison("portfolio_occupancy_pct") < occupancy_below)
    )


def destination_map(view: MetricView, geography: DataFrame) -> DataFrame:
    """Return metrics and coordinates per destination. Coordinates are joined after aggregation."""
    measures = ("hotel_count", "total_revenue_eur", "portfolio_revpar_eur")
    metrics = view.with_measures(hotel_count="count(DISTINCT hotel_id)").measure(
        *measures, by=["destination"]
    )
    return metrics.join(geography, "destination", "left").select(
        *geography.columns, *measures
    )


TABS = {
    "overview": (
        kpi_counters,
        revenue_trend,
        occupancy_trend,
        revpar_vs_adr,
        top_hotels,
        segment_summary,
        occupancy_by_destination,
    ),
    "segments": (
        segment_revenue_share,
        segment_revpar_adr,
        adr_vs_occupancy,
        segment_revpar_trend,
    ),
    "operations": (
        operations_counters,
        cancellations_vs_reservations,
        nps_by_hotel,
        at_risk_hotels,
    ),
}

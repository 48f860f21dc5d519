"""Business questions and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightaudit.functions.dates import Period
from nightaudit.operators.stacking import union_with_label
from nightaudit.plans import alerts, questions
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.layers import Layers, Source, resolve_metric_view
from nightaudit.queries.defaults import AS_OF
from nightaudit.sources.metric_store import open_metrics, publish_metrics
from nightaudit.sources.warehouse import Warehouse


def trailing_days_kpis(
    spark: SparkSession, source: Source, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Portfolio revenue and occupancy since some days before the as-of date."""
    return questions.compute_trailing_kpis(
        resolve_metric_view(spark, source), as_of, days
    )


def revpar_last_month(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """The portfolio's mean RevPAR in the last complete month."""
    return questions.revpar_last_month(resolve_metric_view(spark, source), as_of)


def top_hotels_this_week(
    spark: SparkSession, source: Source, as_of: date = AS_OF, count: int = 5
) -> DataFrame:
    """The leading hotels since Monday, by revenue and by RevPAR."""
    return questions.top_hotels_this_week(
        resolve_metric_view(spark, source), as_of, count
    )


def compare_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    segments: Sequence[str] = ("All-Inclusive", "Family Resort"),
) -> DataFrame:
    """The occupancy of some market segments in the last complete quarter."""
    return questions.compare_segments(
        resolve_metric_view(spark, source), as_of, segments
    )


def low_nps_destinations(
    spark: SparkSession, source: Source, as_of: date = AS_OF, below: float = 60
) -> DataFrame:
    """Destinations whose guest score was below a limit in the last complete month."""
    return questions.low_nps_destinations(
        resolve_metric_view(spark, source), Period.month_before(as_of), below
    )


def hotel_adr_trend(
    spark: SparkSession, source: Source, hotel_id: str = "H-1000000"
) -> DataFrame:
    """One hotel's daily rate over time."""
    return questions.hotel_adr_trend(resolve_metric_view(spark, source), hotel_id)


def gop_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """The estimated operating profit of each country."""
    return questions.gop_by_country(resolve_metric_view(spark, source))


def weighted_segment_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Each segment's rate weighted by rooms sold and guest score weighted by responses, and its walk-ins."""
    return questions.compute_weighted_kpis(
        resolve_metric_view(spark, source), by=["market_segment"]
    )


def destination_revpar_index(spark: SparkSession, source: Source) -> DataFrame:
    """Whether a hotel's weak month was its own or its market's: its RevPAR against its neighbours'."""
    return questions.revpar_index(resolve_metric_view(spark, source))


def morning_board(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """How every active hotel did yesterday against its usual revenue on that weekday."""
    layers = Layers(spark, data_dir)
    return questions.morning_board(layers.gold, layers.hotels, as_of)


def segment_revenue_drivers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """How each segment's revenue moved last month, split into rooms sold and price."""
    return questions.compute_revenue_bridge(Layers(spark, data_dir).gold, as_of)


def occupancy_drop_mom(
    spark: SparkSession, source: Source, more_than_pct: float = 10
) -> DataFrame:
    """Hotels that lost much of their occupancy from one month to the next."""
    return alerts.occupancy_drops(resolve_metric_view(spark, source), more_than_pct)


def alert_revpar_wow(
    spark: SparkSession, source: Source, more_than_pct: float = 15
) -> DataFrame:
    """Hotels that lost much of their RevPAR from one week to the next."""
    return alerts.revpar_drops(resolve_metric_view(spark, source), more_than_pct)


def alert_low_nps(spark: SparkSession, source: Source, below: float = 50) -> DataFrame:
    """Weeks in which a hotel's guest score was below a limit."""
    return alerts.low_nps_weeks(resolve_metric_view(spark, source), below)


def alert_cancellations(
    spark: SparkSession, source: Source, more_than: int = 30
) -> DataFrame:
    """Days on which a hotel reported more cancellations than a limit."""
    return alerts.cancellation_spikes(resolve_metric_view(spark, source), more_than)


def questions_from_published_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Store gold, publish its measures, and answer the seven business questions from one version of them."""
    warehouse = Warehouse.shared(spark, namespace)
    Layers(spark, data_dir).store_gold(warehouse)
    publish_metrics(warehouse, HOTEL_KPIS)
    view = open_metrics(warehouse, HOTEL_KPIS.name)

    def figure(
        name: str, subject: str = "NULL", period: str = "NULL"
    ) -> tuple[str, ...]:
        return f"'{name}'", subject, period, "NULL", name

    shapes = {
        revpar_last_month: figure("avg_revpar_eur", period="month_start"),
        top_hotels_this_week: (
            "measure_name",
            "hotel_id",
            "NULL",
            "rank_no",
            "measure_value",
        ),
        compare_segments: figure("portfolio_occupancy_pct", "market_segment"),
        low_nps_destinations: figure("avg_nps_score", "destination"),
        hotel_adr_trend: figure("avg_adr_eur", period="metric_date"),
        gop_by_country: figure("total_gop_proxy_eur", "country"),
        occupancy_drop_mom: figure("drop_pct", "hotel_id", "month_start"),
    }
    row = "struct<measure_name: string, subject: string, period: date, rank_no: bigint, measure_value: double>"
    answers = {
        question.__name__: question(spark, view).selectExpr(
            f"cast(struct({', '.join(shape)}) AS {row}) AS answer"
        )
        for question, shape in shapes.items()
    }
    return union_with_label("question", answers).select("question", "answer.*")

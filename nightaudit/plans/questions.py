"""Parameterised queries over the metric view for common revenue management questions.

The reference date is always passed as ``as_of``, so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, expr, lit, when

from nightaudit.functions.dates import Period
from nightaudit.functions.numbers import percent, ratio, round_for_comparison, zero_fill
from nightaudit.operators.joins import join_dimension
from nightaudit.operators.layout import materialize
from nightaudit.operators.metrics import MetricView
from nightaudit.operators.sequences import top_rows_per_group

HEADLINE_ALIASES = {
    "total_revenue_eur": "total_revenue",
    "portfolio_occupancy_pct": "occupancy_pct",
    "portfolio_revpar_eur": "revpar",
    "avg_adr_eur": "adr",
    "avg_nps_score": "nps",
}
LEADERBOARD_MEASURES = ("total_revenue_eur", "portfolio_revpar_eur")
WEIGHTED_MEASURES = {
    "weighted_adr_eur": "try_divide(sum(adr_eur * rooms_occupied), sum(nvl2(adr_eur, rooms_occupied, NULL)))",
    "weighted_nps_score": "try_divide(sum(nps_score * nps_responses), sum(nvl2(nps_score, nps_responses, NULL)))",
    "total_walkins": "sum(walkins)",
}


def compute_headline_kpis(view: MetricView, *other_measures: str) -> DataFrame:
    """Return ``other_measures`` followed by the five KPIs reported after a daily run, under their short aliases."""
    return view.measure(*other_measures, *HEADLINE_ALIASES).withColumnsRenamed(
        HEADLINE_ALIASES
    )


def compute_trailing_kpis(view: MetricView, as_of: date, days: int) -> DataFrame:
    """Compute revenue and occupancy starting ``days`` days before ``as_of``, with no upper date bound."""
    recent = view.where(col("metric_date") >= as_of - timedelta(days))
    return recent.measure("total_revenue_eur", "portfolio_occupancy_pct")


def revpar_last_month(view: MetricView, as_of: date) -> DataFrame:
    """Return the mean hotel-day RevPAR for the last complete month."""
    month = Period.month_before(as_of)
    revpar = view.where(month.contains("metric_date")).measure("avg_revpar_eur")
    return revpar.select(lit(month.first).alias("month_start"), "*")


def top_hotels_this_week(
    view: MetricView,
    as_of: date,
    count: int = 5,
    measures: Sequence[str] = LEADERBOARD_MEASURES,
) -> DataFrame:
    """Return the top hotels by each measure for the week to date (from Monday), using a single aggregation."""
    week_view = view.where(Period.week_to_date(as_of).contains("metric_date"))
    hotels = week_view.measure(*measures, by=["hotel_id", "hotel_name"])
    unpivoted = hotels.unpivot(
        ["hotel_id", "hotel_name"], list(measures), "measure_name", "measure_value"
    )
    order_by = [round_for_comparison("measure_value").desc(), "hotel_id"]
    top_hotels = top_rows_per_group(
        unpivoted.dropna(subset="measure_value"),
        ["measure_name"],
        order_by,
        count,
        "rank_no",
    )
    return top_hotels.select(
        "measure_name", "rank_no", "hotel_id", "hotel_name", "measure_value"
    )


def compare_segments(
    view: MetricView, as_of: date, segments: Sequence[str]
) -> DataFrame:
    """Return pooled occupancy for each given market segment in the last complete quarter."""
    in_quarter = Period.quarter_before(as_of).contains("metric_date")
    filtered_view = view.where(in_quarter & col("market_segment").isin(*segments))
    return filtered_view.measure("portfolio_occupancy_pct", by=["market_segment"])


def low_nps_destinations(
    view: MetricView, period: Period, threshold: float = 60
) -> DataFrame:
    """Return destinations whose mean NPS over ``period`` is below ``threshold``."""
    destinations = view.where(period.contains("metric_date")).measure(
        "avg_nps_score", by=["destination"]
    )
    return destinations.where(round_for_comparison("avg_nps_score") < threshold)


def hotel_adr_trend(view: MetricView, hotel_id: str) -> DataFrame:
    """Return ADR per day for a single hotel."""
    return view.where(col("hotel_id") == hotel_id).measure(
        "avg_adr_eur", by=["metric_date"]
    )


def gop_by_country(view: MetricView) -> DataFrame:
    """Return estimated gross operating profit per country."""
    return view.measure("total_gop_proxy_eur", by=["country"])


def compute_weighted_kpis(view: MetricView, by: Sequence[str]) -> DataFrame:
    """Compute ADR weighted by rooms sold, NPS weighted by responses, their unweighted means and total walk-ins."""
    return view.with_measures(**WEIGHTED_MEASURES).measure(
        "avg_adr_eur", "avg_nps_score", *WEIGHTED_MEASURES, by=by
    )


def revpar_index(view: MetricView) -> DataFrame:
    """Compute each hotel's monthly RevPAR as a percentage of the RevPAR of its peers in the same destination.

    Peer totals are the destination's totals minus the hotel's own, which avoids a pairwise self-join.
    """
    market_keys = ("destination", "month_start")
    additive_measures = ("total_revenue_eur", "total_rooms_available")
    monthly_view = view.where("destination IS NOT NULL").with_dimensions(
        month_start="trunc(metric_date, 'month')"
    )
    hotels = materialize(
        monthly_view.measure(
            *additive_measures, "portfolio_revpar_eur", by=["hotel_id", *market_keys]
        )
    )
    market_totals = hotels.groupBy(*market_keys).agg(
        *(F.sum(name).alias(f"market_{name}") for name in additive_measures)
    )
    peer_revpar = ratio(
        *(col(f"market_{name}") - col(name) for name in additive_measures)
    )
    return join_dimension(
        hotels, market_totals, *market_keys, spread_by="hotel_id"
    ).select(
        "hotel_id",
        *market_keys,
        col("portfolio_revpar_eur").alias("revpar_eur"),
        peer_revpar.alias("others_revpar_eur"),
        percent(col("portfolio_revpar_eur"), peer_revpar).alias("revpar_index"),
    )


def morning_board(
    gold: DataFrame, hotels: DataFrame, as_of: date, lookback_weeks: int = 4
) -> DataFrame:
    """Return each active hotel's previous-day metrics and its mean revenue on the same weekday in prior weeks.

    Hotels that did not report are retained because they are the first to need follow-up.
    """
    yesterday = as_of - timedelta(1)
    same_weekdays = [
        yesterday - timedelta(weeks=offset) for offset in range(lookback_weeks + 1)
    ]
    is_yesterday = col("metric_date") == yesterday
    metric_columns = ("daily_revenue_eur", "occupancy_pct", "revpar_eur")
    metrics = (
        gold.where(col("metric_date").isin(same_weekdays))
        .groupBy("hotel_id")
        .agg(
            bool_or(is_yesterday).alias("reported"),
            *(
                F.max(when(is_yesterday, col(name))).alias(name)
                for name in metric_columns
            ),
            avg(when(~is_yesterday, col("daily_revenue_eur"))).alias(
                "usual_revenue_eur"
            ),
        )
    )
    report = (
        hotels.where("active")
        .select("hotel_id", "hotel_name", "market_segment")
        .join(metrics, "hotel_id", "left")
    )
    pct_of_baseline = percent(col("daily_revenue_eur"), "usual_revenue_eur")
    return report.fillna(False, "reported").withColumn("pct_of_usual", pct_of_baseline)


def compute_revenue_bridge(
    gold: DataFrame, as_of: date, by: str = "market_segment"
) -> DataFrame:
    """Decompose last month's revenue change into a volume effect (at the prior month's rate) and a rate effect."""
    month = Period.month_before(as_of)
    prior_month = Period.month_before(month.first)
    hotel_days = gold.where(
        Period(prior_month.first, month.last).contains("metric_date")
    ).dropna(subset="rooms_occupied")
    agg_specs = {
        "previous_revenue_eur": (prior_month, "daily_revenue_eur"),
        "revenue_eur": (month, "daily_revenue_eur"),
        "previous_rooms_sold": (prior_month, "rooms_occupied"),
        "rooms_sold": (month, "rooms_occupied"),
    }
    totals = hotel_days.groupBy(by).agg(
        *(
            zero_fill(F.sum(when(period.contains("metric_date"), col(column)))).alias(
                name
            )
            for name, (period, column) in agg_specs.items()
        )
    )
    revenue_change = expr("revenue_eur - previous_revenue_eur")
    volume_effect = expr("rooms_sold - previous_rooms_sold") * ratio(
        "previous_revenue_eur", "previous_rooms_sold"
    )
    return totals.withColumns(
        {
            "change_eur": revenue_change,
            "volume_effect_eur": volume_effect,
            "rate_effect_eur": revenue_change - volume_effect,
        }
    )

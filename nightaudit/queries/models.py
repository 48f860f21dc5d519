"""Model queries: revenue baselines, peer groups, forecasts and risk scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightaudit.functions.dates import Period
from nightaudit.models.baseline import fit_revenue_baseline
from nightaudit.models.cancellations import score_cancellations
from nightaudit.models.forecast import backtest_occupancy
from nightaudit.models.peers import peer_groups
from nightaudit.operators.layout import materialize
from nightaudit.plans.layers import Layers
from nightaudit.queries.defaults import AS_OF
from nightaudit.sources.inputs import Inputs


def revenue_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel-day's revenue with a baseline fitted on hotel size and that day's market conditions."""
    return fit_revenue_baseline(Layers(spark, data_dir).gold)


def hotel_peer_groups(
    spark: SparkSession, data_dir: str, num_groups: int = 5
) -> DataFrame:
    """Cluster hotels into peer groups by ADR, occupancy and NPS."""
    return peer_groups(Layers(spark, data_dir).kpis, num_groups)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon_days: int = 14
) -> DataFrame:
    """Backtest each hotel's occupancy forecast against actuals for the ``horizon_days`` days before ``as_of``."""
    occupancy = materialize(
        Layers(spark, data_dir).gold.select("hotel_id", "metric_date", "occupancy_pct")
    )
    return backtest_occupancy(occupancy, Period.days_before(as_of, horizon_days))


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 5, 1)
) -> DataFrame:
    """Train on reservations before ``train_before`` and predict the cancellation probability of later ones."""
    return score_cancellations(
        Inputs(spark, data_dir).read("reservations"), train_before
    )

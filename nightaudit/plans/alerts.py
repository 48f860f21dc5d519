"""Threshold alerts on hotel metrics. Weeks run from Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, expr, lag, trunc, when

from nightaudit.functions.numbers import percent, round_for_comparison
from nightaudit.operators.metrics import MetricView
from nightaudit.operators.stacking import union_with_label

ALERT_KEY = ("alert_name", "hotel_id", "period_start")
HOTEL_WEEK = ("hotel_id", "week_start")
WEEKLY_MEASURES = ("portfolio_revpar_eur", "avg_nps_score")

# Input to a weekly alert: a metric view, or a DataFrame with the required measure pre-aggregated by hotel and week.
WeeklySource = MetricView | DataFrame


def occupancy_drops(view: MetricView, threshold_pct: float = 10) -> DataFrame:
    """Return hotel-months whose occupancy fell by more than ``threshold_pct`` percent month over month."""
    monthly = _with_period_start(view, "month").measure(
        "portfolio_occupancy_pct", by=["hotel_id", "month_start", "hotel_name"]
    )
    occupancy = monthly.withColumnRenamed("portfolio_occupancy_pct", "occupancy_pct")
    return _detect_period_drops(occupancy, "month", "occupancy_pct", threshold_pct)


def revpar_drops(source: WeeklySource, threshold_pct: float = 15) -> DataFrame:
    """Return hotel-weeks whose RevPAR fell by more than ``threshold_pct`` percent week over week."""
    weekly = _hotel_weeks(source, "portfolio_revpar_eur")
    return _detect_period_drops(
        weekly.withColumnRenamed("portfolio_revpar_eur", "revpar_eur"),
        "week",
        "revpar_eur",
        threshold_pct,
    )


def low_nps_weeks(source: WeeklySource, threshold: float = 50) -> DataFrame:
    """Return hotel-weeks whose average NPS is below ``threshold``."""
    weekly = _hotel_weeks(source, "avg_nps_score")
    return weekly.where(round_for_comparison("avg_nps_score") < threshold)


def cancellation_spikes(view: MetricView, threshold: int) -> DataFrame:
    """Return hotel-days whose reported cancellations exceed ``threshold``."""
    daily = view.measure(
        "total_cancellations", by=["hotel_id", "metric_date", "hotel_name"]
    )
    return daily.where(col("total_cancellations") > threshold)


def active_alerts(
    view: MetricView, revpar_drop_pct: float, min_nps: float, max_cancellations: int
) -> DataFrame:
    """Return RevPAR, NPS and cancellation alerts in a common schema, with the triggering value in ``alert_value``."""
    # Weeks with neither measure cannot alert. Filtering on both lets the two weekly alerts share one scan and shuffle.
    weekly = _hotel_weeks(view, *WEEKLY_MEASURES).dropna(
        how="all", subset=WEEKLY_MEASURES
    )
    alerts = {
        "alert_revpar_wow": (
            revpar_drops(weekly, revpar_drop_pct),
            "week_start",
            "drop_pct",
        ),
        "alert_low_nps": (
            low_nps_weeks(weekly, min_nps),
            "week_start",
            "avg_nps_score",
        ),
        "alert_cancellations": (
            cancellation_spikes(view, max_cancellations),
            "metric_date",
            "total_cancellations",
        ),
    }
    normalized = {
        name: df.selectExpr(
            "hotel_id",
            f"{start_col} AS period_start",
            f"double({value_col}) AS alert_value",
        )
        for name, (df, start_col, value_col) in alerts.items()
    }
    return union_with_label("alert_name", normalized)


def alert_events(current_alerts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the events to append to the log: ``raised`` for newly active alerts and ``cleared`` for resolved ones.

    An alert's events alternate, so it is open in the log if and only if its event count is odd.
    """
    combined = current_alerts.unionByName(
        event_log.select(*ALERT_KEY, "event"), allowMissingColumns=True
    )
    states = combined.groupBy(*ALERT_KEY).agg(
        expr("count(event) % 2 = 1 AS held"),
        expr("any(event IS NULL) AS holds"),
        expr("max(alert_value) AS alert_value"),
    )
    changed = states.where("holds != held")
    return changed.selectExpr(
        *ALERT_KEY, "if(holds, 'raised', 'cleared') AS event", "alert_value"
    )


def _hotel_weeks(source: WeeklySource, *measures: str) -> DataFrame:
    if isinstance(source, MetricView):
        return _with_period_start(source, "week").measure(*measures, by=HOTEL_WEEK)
    return source.select(*HOTEL_WEEK, *measures)


def _with_period_start(view: MetricView, unit: str) -> MetricView:
    return view.with_dimensions(**{f"{unit}_start": f"trunc(metric_date, '{unit}')"})


def _detect_period_drops(
    periods: DataFrame, unit: str, value_col: str, threshold_pct: float
) -> DataFrame:
    """Find drops between consecutive periods, never comparing across a gap. Expects one row per hotel and period."""
    start_col = f"{unit}_start"
    previous_col = f"previous_{value_col}"
    window = Window.partitionBy("hotel_id").orderBy(start_col)
    is_adjacent = lag(start_col).over(window) == trunc(date_sub(start_col, 1), unit)
    with_previous = periods.withColumn(
        previous_col, when(is_adjacent, lag(value_col).over(window))
    )
    drops = with_previous.withColumn(
        "drop_pct", percent(col(previous_col) - col(value_col), previous_col)
    )
    return drops.where(
        (col(previous_col) > 0) & (round_for_comparison("drop_pct") > threshold_pct)
    )

"""Tests for evaluating the RevPAR, NPS and cancellation alerts together."""

from __future__ import annotations

from datetime import date

import pytest

from nightaudit.operators.layout import materialize
from nightaudit.plans.alerts import active_alerts
from nightaudit.plans.gold import HOTEL_KPIS
from tests.samples import make_df, collect_tuples

HOTEL_DAYS_SCHEMA = (
    "hotel_id string, hotel_name string, metric_date date, "
    "daily_revenue_eur double, rooms_total bigint, nps_score double, cancellations bigint"
)
FIRST, SECOND, THIRD = (date(2024, 3, monday) for monday in (4, 11, 18))


@pytest.fixture
def view(spark):
    """Build a KPI view with weeks missing NPS, revenue or both, and a duplicate row with a null hotel ID."""
    daily_rows = [
        ("unrated", "Test Inn", FIRST, 100.0, 1, None, 0),
        ("unrated", "Test Inn", SECOND, 50.0, 1, None, 0),
        ("paused", None, FIRST, 100.0, 1, 60.0, None),
        ("paused", None, SECOND, None, 1, None, 31),
        ("paused", None, THIRD, 10.0, 1, 60.0, None),
        *[(None, None, FIRST, None, None, 40.0, 16)] * 2,
    ]
    return HOTEL_KPIS.over(materialize(make_df(spark, HOTEL_DAYS_SCHEMA, *daily_rows)))


def test_null_metrics_do_not_trigger_or_suppress_alerts(view):
    assert collect_tuples(active_alerts(view, 15, 50, 30)) == [
        ("alert_cancellations", None, FIRST, 32.0),
        ("alert_cancellations", "paused", SECOND, 31.0),
        ("alert_low_nps", None, FIRST, 40.0),
        ("alert_revpar_wow", "unrated", SECOND, 50.0),
    ]
    assert (
        collect_tuples(active_alerts(HOTEL_KPIS.over(view.rows.limit(0)), 15, 50, 30))
        == []
    )


def test_weekly_alerts_share_one_scan(view):
    alerts = active_alerts(view, 15, 50, 30)
    alerts.collect()
    executed_plan = (
        alerts._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert executed_plan.count("FileScan parquet") == 2

"""Tests for scheduled jobs using hand-calculated examples. Malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from nightaudit.jobs.alerting import check_alerts
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.layers import Layers
from nightaudit.queries import run_view_query, questions
from nightaudit.sources.metric_store import publish_metrics
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import at, hotel, payload, reservation, collect_tuples, write_tables


def march(day):
    return date(2024, 3, day)


def make_daily_payload(day, revenue=1.0, hotel_id="H-1", **overrides):
    return payload(hotel_id, str(march(day)), daily_revenue_eur=revenue, **overrides)


def make_service_tables(**responses_by_hotel):
    """Build mock service tables with one endpoint per hotel and its (day, status, body) responses in order."""
    responses = [
        (hotel_id, *response)
        for hotel_id, hotel_responses in responses_by_hotel.items()
        for response in hotel_responses
    ]
    return {
        "control_endpoints": [
            {"hotel_id": hotel_id, "endpoint_url": hotel_id, "active": True}
            for hotel_id in responses_by_hotel
        ],
        "endpoint_responses": [
            dict(
                response_id=response_id,
                endpoint_url=url,
                request_date=march(day),
                http_status=status,
                body=body,
            )
            for response_id, (url, day, status, body) in enumerate(responses)
        ],
    }


def test_published_metrics_skip_raw_input_and_alert_checks_are_idempotent(
    spark, warehouse, small_dir
):
    Layers(spark, small_dir).store_gold(warehouse)
    publish_metrics(warehouse, HOTEL_KPIS)
    for query, parameters in (
        (questions.hotel_adr_trend, {}),
        (questions.alert_revpar_wow, {"more_than_pct": 5}),
    ):
        result_df = run_view_query(warehouse, query.__name__, **parameters)
        assert (
            "from_json" not in get_physical_plan(result_df) and not result_df.isEmpty()
        )
        assert_same_rows(result_df, query(spark, small_dir, **parameters))
    assert (
        collect_tuples(check_alerts(warehouse))
        == collect_tuples(check_alerts(warehouse))
        != []
    )

"""Tests for the models' mathematical invariants and accuracy on holdout data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, sha2, struct, to_json

from nightaudit.functions.dates import Period
from nightaudit.models.cancellations import score_cancellations
from nightaudit.models.forecast import forecast_occupancy
from nightaudit.models.peers import PROFILE_MEASURES, peer_groups
from nightaudit.models.scaling import solve_factors
from nightaudit.operators.metrics import MetricDefinition
from nightaudit.queries import models
from nightaudit.sources.inputs import Inputs
from tests.samples import make_df, reservation, collect_tuples

MAY = date(2024, 5, 1)
POINTS = MetricDefinition(
    "points", "points", {"hotel_id": "hotel_id"}, {"x": "max(x)", "y": "max(y)"}
)
# Hotel-by-date masks of open days. Groups overlap on just one date, so plain iterative scaling converges slowly.
CHAIN_OF_HOTELS = np.eye(30, 31) + np.eye(30, 31, 1)
THREE_SEASONS = np.kron(np.eye(3), np.ones((20, 50)))
THREE_SEASONS[0, 50] = THREE_SEASONS[20, 100] = 1


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_valid_clusters(hotels_pdf, measures):
    features = (hotels_pdf[measures] - hotels_pdf[measures].mean()) / hotels_pdf[
        measures
    ].std(ddof=0)
    centroids = features.groupby(hotels_pdf.peer_group).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(hotels_pdf)), hotels_pdf.peer_group - 1
    ]
    assert hotels_pdf.sort_values("hotel_id").peer_group.unique().tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_expected_revenue_matches_actual_totals_by_hotel_and_date(
    request, spark, tables
):
    daily_pdf = to_pandas(
        models.revenue_baseline_fit(spark, request.getfixturevalue(tables))
    )
    for key in ("hotel_id", "metric_date"):
        totals = daily_pdf.groupby(key)[
            ["expected_revenue_eur", "daily_revenue_eur"]
        ].sum()
        np.testing.assert_allclose(
            totals.expected_revenue_eur, totals.daily_revenue_eur, rtol=1e-7
        )
    np.testing.assert_allclose(
        daily_pdf.performance_index,
        daily_pdf.daily_revenue_eur / daily_pdf.expected_revenue_eur,
    )
    expected = daily_pdf.pivot(
        index="metric_date", columns="hotel_id", values="expected_revenue_eur"
    )
    relative_size = expected.div(expected["H-1000000"], axis=0).dropna(
        axis=1, how="all"
    )
    np.testing.assert_allclose(relative_size.min(), relative_size.max())


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    "is_open", [CHAIN_OF_HOTELS, THREE_SEASONS], ids=["chain", "seasons"]
)
def test_baseline_converges_when_hotels_share_few_dates(is_open, seed):
    revenue = is_open * np.random.default_rng(seed).lognormal(8, 1.5, is_open.shape)
    calls = []

    def compute_weights(factors):
        calls.append(1)
        return revenue.sum(axis=1) / (is_open @ factors) @ is_open

    factors = solve_factors(revenue.sum(axis=0), compute_weights, tolerance=1e-9)
    np.testing.assert_allclose(
        factors * compute_weights(factors), revenue.sum(axis=0), rtol=1e-8
    )
    assert len(calls) < 500


def test_peer_groups_form_compact_clusters(spark, medium_dir):
    assert_valid_clusters(
        to_pandas(models.hotel_peer_groups(spark, medium_dir)), list(PROFILE_MEASURES)
    )


def test_peer_groups_on_large_input_do_not_depend_on_partitioning(spark):
    def cluster_hotels(num_partitions):
        points_df = spark.range(0, 5_000, 1, num_partitions).selectExpr(
            "id AS hotel_id", "sin(id) AS x", "id * id % 97 AS y"
        )
        return peer_groups(POINTS.over(points_df), measures=["x", "y"])

    clustered_df = cluster_hotels(1)
    assert_valid_clusters(to_pandas(clustered_df), ["x", "y"])
    assert collect_tuples(clustered_df) == collect_tuples(cluster_hotels(7))


def test_peer_groups_handle_outliers_that_dominate_variance(spark):
    columns = (
        "id AS hotel_id",
        "if(id = 7, 1e4, sin(id)) AS x",
        "if(id = 8, 1e4, cos(id * id)) AS y",
    )
    clustered_df = peer_groups(
        POINTS.over(spark.range(20_000).selectExpr(*columns)), measures=["x", "y"]
    )
    assert_valid_clusters(to_pandas(clustered_df), ["x", "y"])


def test_identical_hotels_share_peer_group_with_fewer_points_than_clusters(spark):
    rows = [("c", 1.0, 0.1), ("a", 2.0, 0.1), ("b", 1.0, 0.1), ("d", None, 0.1)]
    clustered_df = peer_groups(
        POINTS.over(make_df(spark, "hotel_id string, x double, y double", *rows)),
        measures=["x", "y"],
    )
    assert collect_tuples(clustered_df, "hotel_id", "peer_group") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_forecast_outperforms_mean_baseline(spark, medium_dir):
    forecast_pdf = to_pandas(models.occupancy_forecast(spark, medium_dir))
    assert set(forecast_pdf.groupby("hotel_id").size()) == {14}
    assert forecast_pdf.forecast_pct.between(0, 100).all()
    mae = (
        forecast_pdf[["forecast_pct", "baseline_pct"]]
        .sub(forecast_pdf.actual_pct, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_pct <= 0.7 * mae.baseline_pct


def test_forecast_ignores_actuals_in_horizon_and_handles_sparse_history(spark):
    history = [("one day", MAY - timedelta(1), 40.0), ("long ago", date(1, 1, 1), 70.0)]
    future = [("one day", MAY, 100.0), ("not yet open", MAY, 100.0)]
    gold_df = make_df(
        spark,
        "hotel_id string, metric_date date, occupancy_pct double",
        *history,
        *future,
    )
    forecast_df = forecast_occupancy(gold_df, Period(MAY, MAY + timedelta(6)))
    expected = [("long ago", 70.0)] * 7 + [("one day", pytest.approx(40))] * 7
    assert collect_tuples(forecast_df, "hotel_id", "forecast_pct") == expected


def test_cancellation_scores_meet_auc_and_log_loss_thresholds(spark, medium_dir):
    scored_pdf = to_pandas(models.cancellation_risk(spark, medium_dir))
    cancelled = scored_pdf.cancelled
    probability = scored_pdf.cancel_probability

    def log_loss(predicted_prob):
        return -np.log(np.where(cancelled, predicted_prob, 1 - predicted_prob)).mean()

    roc_auc = (probability.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    assert roc_auc >= 0.68
    assert log_loss(probability) < log_loss(cancelled.mean())


def test_cancellation_scores_have_no_label_leakage(spark, odd_dir):
    reservations_df = Inputs(spark, odd_dir).read("reservations").distinct()
    reservations_df = reservations_df.withColumn(
        "reservation_id", sha2(to_json(struct("*")), 256)
    ).dropna(subset="status")
    relabelled_df = reservations_df.withColumn(
        "status", expr("if(check_in >= '2024-05-01', 'CANCELLED', status)")
    )
    scores = collect_tuples(score_cancellations(reservations_df, MAY).drop("cancelled"))
    assert scores == collect_tuples(
        score_cancellations(relabelled_df, MAY).drop("cancelled")
    )
    assert scores and all(0 < probability < 1 for _, probability in scores)


def test_scores_cancellations_without_training_data(spark):
    scored_df = score_cancellations(
        make_df(spark, "reservations", reservation("R-1", check_in="2024-06-01")), MAY
    )
    assert collect_tuples(scored_df) == [("R-1", False, pytest.approx(0.5))]

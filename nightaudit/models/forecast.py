"""Forecast occupancy as each hotel's exponentially weighted level plus its weekly seasonality.

The model is fitted using only aggregations, from seven rows of sums per hotel (one per weekday).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    try_element_at,
    weekday,
)

from nightaudit.functions.dates import Period
from nightaudit.functions.numbers import zero_fill


def forecast_occupancy(
    gold: DataFrame, horizon: Period, half_life_days: float = 4
) -> DataFrame:
    """Return ``forecast_pct`` per hotel and day of the horizon, training only on data from before the horizon.

    Hotels with no history are omitted. Each day's weight in the level halves every ``half_life_days``.
    ``baseline_pct`` is the hotel's unweighted mean, which serves as a naive benchmark.
    """
    weight = F.pow(0.5, datediff(lit(horizon.first), "metric_date") / half_life_days)
    history = gold.where(col("metric_date") < horizon.first).withColumn(
        "weight", weight
    )
    weekday_totals = history.groupBy(
        "hotel_id", weekday("metric_date").alias("weekday")
    ).agg(
        expr("count(*) AS days"),
        expr("sum(occupancy_pct) AS total"),
        expr("sum(weight) AS weight"),
        expr("sum(weight * occupancy_pct) AS weighted_total"),
    )
    window = Window.partitionBy("hotel_id")
    with_mean = weekday_totals.withColumn(
        "baseline_pct", F.sum("total").over(window) / F.sum("days").over(window)
    )
    # One pseudo-observation at the mean shrinks the effect of a rarely observed weekday towards 0.
    with_effects = with_mean.withColumn(
        "effect", expr("(total - days * baseline_pct) / (days + 1)")
    )
    models = with_effects.groupBy("hotel_id").agg(
        expr("max(baseline_pct) AS baseline_pct"),
        expr("try_divide(sum(weighted_total - weight * effect), sum(weight)) AS level"),
        expr("map_from_entries(collect_list(struct(weekday, effect))) AS effects"),
    )
    hotel_days = models.withColumn("metric_date", horizon.each_day())
    prediction = coalesce("level", "baseline_pct") + zero_fill(
        try_element_at("effects", weekday("metric_date"))
    )
    clipped_prediction = least(greatest(prediction, lit(0.0)), lit(100.0))
    return hotel_days.select(
        "hotel_id",
        "metric_date",
        "baseline_pct",
        clipped_prediction.alias("forecast_pct"),
    )


def backtest_occupancy(gold: DataFrame, horizon: Period) -> DataFrame:
    """Forecast a past horizon and add ``actual_pct`` from the gold table where available."""
    actuals = gold.where(horizon.contains("metric_date")).select(
        "hotel_id", "metric_date", "occupancy_pct"
    )
    joined = forecast_occupancy(gold, horizon).join(
        actuals, ["hotel_id", "metric_date"], "left"
    )
    return joined.selectExpr(
        "hotel_id",
        "metric_date",
        "baseline_pct",
        "occupancy_pct AS actual_pct",
        "forecast_pct",
    )

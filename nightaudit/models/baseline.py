"""Model expected revenue as the product of a hotel factor and a date factor.

Simple averages would confound hotel openings or missing weeks with market changes. Iterative proportional fitting
avoids this by finding factors whose products sum to the actual revenue of every hotel and every date.

Given the date factors, each hotel's factor can be computed from its own daily rows. Only the date factors, whose count
is bounded by the date range, are therefore solved iteratively, and each iteration scans one row per hotel.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
)

from nightaudit.models.scaling import solve_factors
from nightaudit.operators.layout import cached, materialize


def fit_revenue_baseline(gold: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return expected revenue and ``performance_index`` (actual / expected) per hotel-day with positive revenue."""
    daily = materialize(
        gold.where("daily_revenue_eur > 0").select(
            "hotel_id", "metric_date", "daily_revenue_eur"
        )
    )
    revenue_by_date = sorted(
        daily.groupBy(unix_date("metric_date")).sum("daily_revenue_eur").collect()
    )
    exploded_dates = posexplode(
        _array_literal([day for day, _ in revenue_by_date], "int")
    ).alias("slot", "day")
    date_lookup = daily.sparkSession.range(1, numPartitions=1).select(exploded_dates)
    hotels = (
        daily.join(date_lookup, unix_date("metric_date") == col("day"))
        .groupBy("hotel_id")
        .agg(
            F.sum("daily_revenue_eur").alias("revenue"),
            collect_list(struct("slot", "metric_date", "daily_revenue_eur")).alias(
                "days"
            ),
        )
        .withColumn("slots", col("days.slot"))
    )
    with cached(hotels.select("revenue", "slots")) as hotel_totals:
        date_totals = np.array([revenue for _, revenue in revenue_by_date])
        factors = solve_factors(
            date_totals,
            lambda candidate: _hotel_factor_sums(hotel_totals, candidate),
            tolerance,
        )

    hotel_days = _with_hotel_factor(hotels, factors).select(
        "hotel_id", "hotel_factor", inline("days")
    )
    expected_revenue = col("hotel_factor") * get(
        _array_literal(factors.tolist(), "double"), "slot"
    )
    fitted = hotel_days.select(
        *daily.columns, expected_revenue.alias("expected_revenue_eur")
    )
    return fitted.withColumn(
        "performance_index", try_divide("daily_revenue_eur", "expected_revenue_eur")
    )


def _hotel_factor_sums(hotel_totals: DataFrame, date_factors: np.ndarray) -> np.ndarray:
    """For each date, sum the factors of the hotels with revenue on that date."""
    hotel_days = _with_hotel_factor(hotel_totals, date_factors).select(
        "hotel_factor", explode("slots").alias("slot")
    )
    return np.array(
        [
            total
            for _, total in sorted(
                hotel_days.groupBy("slot").sum("hotel_factor").collect()
            )
        ]
    )


def _with_hotel_factor(hotels: DataFrame, date_factors: np.ndarray) -> DataFrame:
    factors = _array_literal(date_factors.tolist(), "double")
    date_factor_sum = aggregate(
        "slots", lit(0.0), lambda acc, date_index: acc + get(factors, date_index)
    )
    return hotels.withColumn("hotel_factor", col("revenue") / date_factor_sum)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call instead of one call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")

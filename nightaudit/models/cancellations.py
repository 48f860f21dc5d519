"""Predict cancellation probability with logistic regression on lead time, channel and relative price.

Features are binned into a few thousand combinations, so one aggregation reduces any number of reservations to a small
weighted training set. Scoring uses a native column expression.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
)

from nightaudit.functions.dates import parse_date
from nightaudit.operators.dedup import greatest_per_key
from nightaudit.operators.joins import join_dimension
from nightaudit.operators.layout import cached, materialize
from nightaudit.plans.silver import KNOWN_CHANNELS, lead_days

FEATURES = {
    "lead_weeks": "least(greatest(lead_days, 0) div 7, 26)",
    "lead_unknown": "lead_days IS NULL OR lead_days < 0",
    "relative_price": "least(greatest(coalesce(round(log_rate - usual_log_rate, 1), 0), -1), 1)",
    **{
        f"via_{channel.lower()}": f"channel <=> '{channel}'"
        for channel in KNOWN_CHANNELS
    },
}
# Keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 15.0


def score_cancellations(raw_reservations: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on stays that check in before ``cutoff_date`` and predict ``cancel_probability`` for the rest."""
    labelled = _labelled_stays(raw_reservations)
    is_training = col("check_in") < cutoff_date
    stays = _with_features(labelled, labelled.where(is_training))
    log_odds = least(
        greatest(_fit(stays.where(is_training)), lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS)
    )
    probability = (1 / (1 + exp(-log_odds))).alias("cancel_probability")
    return stays.where(~is_training).select("reservation_id", "cancelled", probability)


def _labelled_stays(raw_reservations: DataFrame) -> DataFrame:
    """Return one labelled row per reservation with a status and a check-in date, including cancellations."""
    check_in = parse_date(col("check_in"))
    stays = greatest_per_key(raw_reservations, ["reservation_id"]).select(
        *("reservation_id", "hotel_id", "channel"),
        check_in.alias("check_in"),
        expr("status = 'CANCELLED' AS cancelled"),
        lead_days(check_in).alias("lead_days"),
        ln("adr_eur").alias("log_rate"),
    )
    return materialize(stays.dropna(subset=["check_in", "cancelled"]))


def _with_features(stays: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the feature columns. Price is relative to the hotel's mean log rate in the training data."""
    avg_rates = materialize(
        train_df.groupBy("hotel_id").agg(
            F.round(avg("log_rate"), 6).alias("usual_log_rate")
        )
    )
    joined = join_dimension(stays, avg_rates, "hotel_id", spread_by="reservation_id")
    return joined.withColumns(
        {name: expr(f"double({expression})") for name, expression in FEATURES.items()}
    )


def _fit(stays: DataFrame) -> Column:
    """Fit the model and return the log-odds of cancellation as a column expression over the features."""
    # A pseudocount of 0.5 per class keeps the fit defined when the training set is empty or has only one class.
    prior = stays.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS cancelled", "0.5D AS weight"
    )
    counts = stays.groupBy("cancelled", *FEATURES).agg(
        count("*").cast("double").alias("weight")
    )
    weighted_samples = counts.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    features = array_to_vector(array(*FEATURES)).alias("features")
    with cached(
        weighted_samples.select(expr("double(cancelled) AS label"), "weight", features)
    ) as train_df:
        model = LogisticRegression(
            weightCol="weight", family="binomial", regParam=1e-3
        ).fit(train_df)
    # The trailing digits depend on summation order, so round the coefficients to keep scores deterministic.
    intercept, *coefs = (
        round(float(value), 6)
        for value in (model.intercept, *model.coefficients.toArray())
    )
    return sum(
        (col(name) * coef for name, coef in zip(FEATURES, coefs, strict=True)),
        lit(intercept),
    )

"""Analyses of the central booking system's reservations.

Reservations can be heavily skewed by hotel. Where possible, they are pre-aggregated per hotel before joining the
hotel dimension; otherwise the join uses the skew-resistant ``join_dimension``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    when,
)

from nightaudit.functions.dates import month_start
from nightaudit.functions.numbers import percent, ratio, zero_fill
from nightaudit.functions.text import normalize_code
from nightaudit.operators.access import AccessPolicy
from nightaudit.operators.joins import join_dimension
from nightaudit.operators.layout import (
    estimated_bytes,
    is_large,
    estimate_partition_count,
)
from nightaudit.operators.stacking import union_with_label
from nightaudit.plans.bronze import HOTEL_DAY_KEYS
from nightaudit.plans.gold import BOOKING_TOTALS
from nightaudit.plans.silver import KNOWN_CHANNELS, clean_reservations, lead_days
from nightaudit.sources.writer import TableSpec

BOOKING_SKETCHES = TableSpec(
    "booking_sketches", "A mergeable sketch of each hotel's distinct reservation ids."
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# Limits the rank error of an approximate quantile to 1/2,000 of the group's row count.
QUANTILE_ACCURACY = 2_000
# Salt each group across about 1/N of the partitions, so each task sees few groups but a skewed group spans many tasks.
TASKS_PER_GROUP_SHARE = 8
# Below this input size, all exploded nights fit in a single task, so rebalancing is not worth the shuffle.
GATHER_FROM_BYTES = 8 << 20


def normalise_reservations(raw_reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Clean and enrich reservations, normalising statuses first so that every variant of cancelled is dropped."""
    reservations = clean_reservations(
        raw_reservations.withColumn("status", normalize_code("status"))
    )
    attributes = hotels.selectExpr(
        "hotel_id", "true AS hotel_known", "hotel_name", "country", "market_segment"
    )
    joined = join_dimension(
        reservations, attributes, "hotel_id", spread_by="reservation_id"
    )
    return joined.select(*reservations.columns, *attributes.columns[1:]).fillna(
        False, "hotel_known"
    )


def apply_reservation_policy(
    reservations: DataFrame, hotels: DataFrame, policy: AccessPolicy
) -> DataFrame:
    """Apply an access policy to the reservations. The policy may also reference the hotel's ``country``."""
    with_country = join_dimension(
        reservations,
        hotels.select("hotel_id", "country"),
        "hotel_id",
        spread_by="reservation_id",
    )
    return policy.apply(with_country.select(*reservations.columns, "country"))


def aggregate_stay_nights(reservations: DataFrame) -> DataFrame:
    """Aggregate booked rooms, guests and revenue per hotel and night. A same-day stay counts as one night.

    Stays with the same dates are pre-aggregated, so only distinct stays are exploded into nights. Large inputs are
    rebalanced by hotel and month, so each task combines overlapping nights instead of holding state for every hotel.
    """
    stay_length = greatest(datediff("check_out", "check_in"), lit(1)).alias("length")
    stays = reservations.groupBy("hotel_id", "check_in", stay_length).agg(
        F.expr("count(*) AS rooms"),
        F.expr("sum(guests) AS guests"),
        F.expr("sum(total_revenue_eur) AS revenue"),
    )
    if estimated_bytes(reservations) > GATHER_FROM_BYTES:
        stays = stays.withColumn("month", month_start("check_in")).hint(
            "rebalance", "hotel_id", "month"
        )
    nights = stays.withColumn("night", F.expr("explode(sequence(0, length - 1))"))
    return nights.groupBy(
        "hotel_id", date_add("check_in", "night").alias("stay_date")
    ).agg(
        F.sum("rooms").alias("rooms_booked"),
        zero_fill(F.sum("guests")).alias("guests"),
        F.expr("sum(revenue / length) AS night_revenue_eur"),
    )


def channel_mix(reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute bookings, revenue, mean ADR and channel revenue share per check-in month, segment and channel."""
    channel = (
        when(col("channel").isin(*KNOWN_CHANNELS), col("channel"))
        .otherwise("OTHER")
        .alias("channel")
    )
    per_hotel = reservations.groupBy(
        "hotel_id", month_start("check_in").alias("month_start"), channel
    ).agg(
        F.expr("count(*) AS stays"),
        F.expr("sum(total_revenue_eur) AS revenue"),
        F.expr("sum(adr_eur) AS rate_sum"),
        F.expr("count(adr_eur) AS rates"),
    )
    with_segment = per_hotel.join(
        hotels.select("hotel_id", "market_segment"), "hotel_id", "left"
    )
    per_channel = with_segment.groupBy("month_start", "market_segment", "channel").agg(
        F.expr("sum(stays) AS reservations_count"),
        F.expr("sum(revenue) AS booked_revenue_eur"),
        ratio(F.sum("rate_sum"), F.sum("rates")).alias("avg_booking_adr_eur"),
    )
    segment_revenue = F.sum("booked_revenue_eur").over(
        Window.partitionBy("month_start", "market_segment")
    )
    return per_channel.withColumn(
        "revenue_share_pct", percent(col("booked_revenue_eur"), segment_revenue)
    )


def booking_pace(
    reservations: DataFrame, hotels: DataFrame, days_ahead: Sequence[int]
) -> DataFrame:
    """Compute cumulative bookings, revenue and share of final revenue per segment, check-in month and lead time.

    Reservations with an unknown booking date count towards final revenue but not towards any lead-time threshold.
    Large inputs are joined to their segment first, so tasks keep aggregation state per segment rather than per hotel.
    """
    check_in = col("check_in")
    lead_bucket = array_max(
        array(*(when(col("lead_days") >= days, days) for days in days_ahead))
    ).alias("reached")
    stays = reservations.withColumns(
        {"lead_days": lead_days(check_in), "month_start": month_start(check_in)}
    )
    agg_exprs = F.expr("count(*) AS stays"), F.expr("sum(total_revenue_eur) AS revenue")
    segments = hotels.select("hotel_id", "market_segment")
    if is_large(reservations):
        stays = join_dimension(stays, segments, "hotel_id", spread_by="reservation_id")
        with_segment = stays.groupBy("market_segment", "month_start", lead_bucket).agg(
            *agg_exprs
        )
    else:
        with_segment = (
            stays.groupBy("hotel_id", "month_start", lead_bucket)
            .agg(*agg_exprs)
            .join(segments, "hotel_id", "left")
        )
    exploded = with_segment.withColumn(
        "days_ahead", explode(lit(list(days_ahead)).cast("array<bigint>"))
    )
    revenue = F.expr("sum(if(reached >= days_ahead, revenue, 0))")
    return exploded.groupBy("market_segment", "month_start", "days_ahead").agg(
        F.expr("sum(if(reached >= days_ahead, stays, 0)) AS reservations_count"),
        revenue.alias("booked_revenue_eur"),
        percent(revenue, F.sum("revenue")).alias("pct_of_final_revenue"),
    )


def reconcile_revenue(gold: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reconcile reported and booked revenue per hotel and month, including bookings with no matching gold row."""
    reported = gold.selectExpr(*HOTEL_DAY_KEYS, "daily_revenue_eur", "true AS in_gold")
    hotel_days = reported.join(
        bookings.select(*HOTEL_DAY_KEYS, *BOOKING_TOTALS), list(HOTEL_DAY_KEYS), "full"
    )
    agg_exprs = {
        "gold_days": "count(in_gold)",
        "reported_revenue_eur": "sum(daily_revenue_eur)",
        "booked_revenue_eur": "sum(booked_revenue_eur)",
        "reservations_count": "sum(reservations_count)",
        "unmatched_revenue_eur": "sum(booked_revenue_eur) FILTER (WHERE in_gold IS NULL)",
        "unmatched_reservations": "sum(reservations_count) FILTER (WHERE in_gold IS NULL)",
    }
    monthly_totals = hotel_days.groupBy(
        "hotel_id", month_start("metric_date").alias("month_start")
    ).agg(*(zero_fill(F.expr(expr)).alias(name) for name, expr in agg_exprs.items()))
    return monthly_totals.withColumn(
        "booked_share", ratio("booked_revenue_eur", "reported_revenue_eur")
    )


def booking_sketches(reservations: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of reservation ids per hotel. Input may contain duplicates."""
    sketch = hll_sketch_agg("reservation_id", SKETCH_PRECISION)
    return reservations.groupBy("hotel_id").agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_bookings(sketches: DataFrame, hotels: DataFrame) -> DataFrame:
    """Estimate distinct reservations per hotel, per country and overall. Merged sketches count a shared id once."""
    merge_exprs = zero_fill(F.sum("row_count")).alias("row_count"), hll_union_agg(
        "sketch"
    ).alias("sketch")
    with_country = sketches.join(
        hotels.select("hotel_id", "country"), "hotel_id", "left"
    )
    grains = {
        "hotel": sketches.withColumnRenamed("hotel_id", "group_value"),
        "country": with_country.groupBy(col("country").alias("group_value")).agg(
            *merge_exprs
        ),
        "all": sketches.agg(
            lit(None).cast("string").alias("group_value"), *merge_exprs
        ),
    }
    return (
        union_with_label("grain", grains)
        .withColumn("approx_reservations", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def estimate_rate_percentiles(
    reservations: DataFrame,
    hotels: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate nightly rate percentiles per segment and check-in month using mergeable quantile summaries.

    A task with many groups falls back to sort-based aggregation, so large inputs are first repartitioned by salted
    group key, with a partition count that scales with the input size.
    """
    rates = reservations.select(
        "reservation_id", "hotel_id", "check_in", "adr_eur"
    ).dropna(subset="adr_eur")
    with_segment = join_dimension(
        rates,
        hotels.select("hotel_id", "market_segment"),
        "hotel_id",
        spread_by="reservation_id",
    )
    with_month = with_segment.withColumn("month_start", month_start("check_in"))
    group_keys = ("market_segment", "month_start")
    if is_large(rates):
        num_partitions = estimate_partition_count(rates)
        salt = pmod(
            F.hash("reservation_id"), lit(num_partitions // TASKS_PER_GROUP_SHARE + 1)
        )
        with_month = with_month.withColumn("_share", salt).repartition(
            num_partitions, *group_keys, "_share"
        )
    estimates = percentile_approx(
        "adr_eur", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    aggregated = with_month.groupBy(*group_keys).agg(
        count("*").alias("reservations_count"), estimates.alias("estimates")
    )
    columns = {
        f"adr_p{percentile}": get("estimates", index)
        for index, percentile in enumerate(percentiles)
    }
    return aggregated.withColumns(columns).drop("estimates")

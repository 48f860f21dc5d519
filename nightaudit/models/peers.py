"""Cluster hotels with similar performance into peer groups using k-means.

MLlib initialises k-means from a sample that depends on partitioning, so cluster assignments could differ between runs
on the same data. This implementation seeds the initialisation from hotel ids alone to keep it deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
)

from nightaudit.operators.layout import materialize
from nightaudit.operators.metrics import MetricView

PROFILE_MEASURES = ("avg_adr_eur", "portfolio_occupancy_pct", "avg_nps_score")
RESTARTS = 8
MAX_PASSES = 100
# Stop iterating when at most this fraction of hotels would be reassigned to another cluster.
REASSIGNMENT_TOLERANCE = 0.005


def peer_groups(
    view: MetricView, num_clusters: int = 5, measures: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Assign a ``peer_group`` to each hotel with no missing measures. Groups are numbered by their lowest hotel id."""
    profiles = materialize(
        view.measure(*measures, by=["hotel_id"]).dropna(subset=list(measures))
    )
    points = profiles.withColumn("point", _standardise(profiles, measures))
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(None).cast("bigint"))
    centres, clusters = _refine_centres(points, _init_centres(points, num_clusters))
    cluster_order = lit(
        [
            cluster.centre
            for cluster in sorted(clusters, key=lambda cluster: cluster.lowest_id)
        ]
    )
    return points.select(
        *profiles.columns,
        array_position(cluster_order, _nearest_centre_index(centres)).alias(
            "peer_group"
        ),
    )


def _standardise(profiles: DataFrame, measures: Sequence[str]) -> Column:
    """Return the measures as an array of z-scores. A measure that is constant up to floating-point error becomes 0."""
    moments = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in measures)
    ).first()
    return array(
        *(
            (
                (col(name) - mean) / stddev
                if stddev and stddev > 1e-12 * abs(mean)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(measures, moments, strict=True)
        )
    )


def _init_centres(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Run several k-means++ initialisations and return the centres with the lowest inertia.

    One aggregation samples the next centre for every restart. Sampling is weighted by taking the minimum of a
    hash-based exponential variate divided by each point's squared distance to its nearest existing centre. Fewer than
    ``num_clusters`` centres are returned only if there are too few distinct points.
    """
    centre_sets: list[list[list[float]]] = [[] for _ in range(RESTARTS)]
    for step in range(num_clusters):
        aggs = []
        for restart, centres in enumerate(centre_sets):
            variate = expr(
                f"-ln((pmod(xxhash64(hotel_id, {restart}, {step}), {2**52}) + 1) / {2**52}D)"
            )
            aggs.append(
                min_by(
                    "point",
                    (
                        try_divide(
                            variate, _nearest_centre_with_distance(centres).distance
                        )
                        if centres
                        else variate
                    ),
                )
            )
        new_centres = list(points.agg(*aggs).first())
        if None in new_centres:
            break
        centre_sets = [
            [*centres, centre]
            for centres, centre in zip(centre_sets, new_centres, strict=True)
        ]
    inertias = points.agg(
        *(
            F.sum(_nearest_centre_with_distance(centres).distance)
            for centres in centre_sets
        )
    ).first()
    # Round to float32 so that summation order does not break ties between equally good initialisations.
    return np.array(centre_sets[np.argmin(np.array(inertias, np.float32))])


def _refine_centres(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm until assignments converge, stopping early if an update would leave a cluster empty."""
    clusters = _assign_clusters(points, centres, centres)
    for _ in range(MAX_PASSES):
        new_centres = np.array([cluster.mean for cluster in clusters])
        new_clusters = _assign_clusters(points, new_centres, centres)
        num_reassigned = sum(row.moved for row in new_clusters)
        num_hotels = sum(row.hotels for row in new_clusters)
        if (
            len(new_clusters) < len(clusters)
            or num_reassigned <= REASSIGNMENT_TOLERANCE * num_hotels
        ):
            break
        centres, clusters = new_centres, new_clusters
    return centres, clusters


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> list[Row]:
    """Assign each hotel to its nearest centre in a single pass and return one summary row per cluster."""
    assigned = points.withColumns(
        {
            "centre": _nearest_centre_index(centres),
            "earlier_centre": _nearest_centre_index(prev_centres),
        }
    )
    summary = assigned.groupBy("centre").agg(
        array(*(avg(get("point", axis)) for axis in range(centres.shape[1]))).alias(
            "mean"
        ),
        count("*").alias("hotels"),
        expr("count_if(centre != earlier_centre) AS moved"),
        F.min("hotel_id").alias("lowest_id"),
    )
    return sorted(summary.collect())


def _nearest_centre_index(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``point``."""
    return _nearest_centre_with_distance(centres.tolist()).centre


def _nearest_centre_with_distance(centres: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` and index (``centre``) of the centre nearest to ``point``."""
    candidates = []
    for index, centre in enumerate(centres):
        distance = " + ".join(
            f"pow(point[{axis}] - ({coordinate!r}D), 2)"
            for axis, coordinate in enumerate(centre)
        )
        candidates.append(f"struct({distance} AS distance, {index} AS centre)")
    return expr(f"array_min(array({', '.join(candidates)}))")

"""Revenue, occupancy and RevPAR per market segment and day, updated incrementally as payloads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from nightaudit.operators.dedup import first_per_key
from nightaudit.operators.joins import semi_join
from nightaudit.operators.layout import collect_epoch_days
from nightaudit.operators.quality import Action, violates_any
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, parse_landed_files
from nightaudit.plans.gold import GOLD, HOTEL_KPIS, compute_hotel_day_kpis
from nightaudit.plans.silver import ARRIVAL_ORDER, SILVER_HOTELS, filter_keyed_payloads
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.revisions import IS_LIVE, publish_latest_view
from nightaudit.streaming.runner import run_and_publish, get_or_create_version

GRAIN = ("market_segment", "metric_date")
METRIC_COLUMNS = ("daily_revenue_eur", "rooms_occupied", "rooms_total")
MEASURES = (
    "hotels_reporting",
    "total_revenue_eur",
    "portfolio_occupancy_pct",
    "portfolio_revpar_eur",
)

LIVE_SEGMENTS = TableSpec(
    "live_segment_kpis_revisions",
    "Revenue, occupancy and RevPAR per market segment and day, after each batch that touched them.",
)
SEGMENT_HOTEL_DAYS = TableSpec(
    "live_segment_hotel_days",
    "The figures of each batch's first payload of a hotel and day.",
    cluster_by=("metric_date", "hotel_id"),
    weeks_of="metric_date",
)


def maintain_segment_kpis(
    warehouse: Warehouse, files_df: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Update and return segment KPIs from an unordered stream of landed files, using each hotel-day's first payload.

    Each batch writes its hotel-day metrics, enriched with room counts and segments from the silver hotels table.
    Affected groups are then re-aggregated from the stored metrics for their dates and appended. ``rebuild`` starts
    from scratch.
    """
    kpi_version = get_or_create_version(warehouse.table(LIVE_SEGMENTS), rebuild)
    metrics_version = kpi_version.companion(SEGMENT_HOTEL_DAYS)
    hotels_df = warehouse.table(SILVER_HOTELS).read()
    metrics_version.start_empty(_extract_hotel_day_metrics(files_df, hotels_df).schema)
    kpi_version.start_empty(
        _aggregate_segment_kpis(metrics_version.read([0]), batch=0).schema
    )

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        metrics_version.append(_extract_hotel_day_metrics(batch_df, hotels_df), batch)
        new_df = metrics_version.read([batch])
        affected_df = semi_join(
            metrics_version.read(days=collect_epoch_days(new_df, "metric_date")),
            new_df.select(*GRAIN).distinct(),
            GRAIN,
        )
        kpi_version.append(_aggregate_segment_kpis(affected_df, batch), batch)

    run_and_publish(files_df, kpi_version, write_batch)
    metrics_version.publish()
    return publish_latest_view(
        kpi_version, "live_segment_kpis", GRAIN, ["_batch"]
    ).drop("_batch")


def _extract_hotel_day_metrics(files_df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    """Extract metrics from the first payload of each hotel-day.

    A payload that violates a gold drop rule gets null metrics, but still takes precedence over later payloads.
    """
    kpis_df = compute_hotel_day_kpis(
        first_per_key(
            filter_keyed_payloads(parse_landed_files(files_df)),
            HOTEL_DAY_KEYS,
            ARRIVAL_ORDER,
        ),
        hotels_df,
    )
    is_valid = ~violates_any(GOLD.rules, Action.DROP)
    metric_cols = (when(is_valid, col(name)).alias(name) for name in METRIC_COLUMNS)
    return kpis_df.select(
        *HOTEL_DAY_KEYS,
        *ARRIVAL_ORDER,
        "market_segment",
        is_valid.alias("passes"),
        *metric_cols,
    )


def _aggregate_segment_kpis(metrics_df: DataFrame, batch: int) -> DataFrame:
    view = HOTEL_KPIS.over(first_per_key(metrics_df, HOTEL_DAY_KEYS, ARRIVAL_ORDER))
    aggregated_df = view.with_measures(hotels_reporting="count_if(passes)").measure(
        *MEASURES, by=GRAIN
    )
    return aggregated_df.selectExpr(
        "*", f"hotels_reporting > 0 AS {IS_LIVE}", f"bigint({batch}) AS _batch"
    )

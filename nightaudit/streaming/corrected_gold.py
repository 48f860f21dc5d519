"""A hotel-day fact table in which corrections supersede previously reported values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from nightaudit.operators.dedup import first_per_key
from nightaudit.operators.layout import cached, collect_epoch_days
from nightaudit.operators.quality import Action, violates_any
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, parse_landed_files
from nightaudit.plans.gold import GOLD, booking_rollup, prepare_gold
from nightaudit.plans.silver import (
    ARRIVAL_ORDER,
    SILVER_HOTELS,
    SILVER_RESERVATIONS,
    filter_keyed_payloads,
)
from nightaudit.sources.warehouse import Days, Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.revisions import IS_LIVE, publish_latest_view
from nightaudit.streaming.runner import run_and_publish, get_or_create_version

# Gold's rules only warn here: a row that violates a drop rule is stored as a tombstone for its hotel-day.
CORRECTED_GOLD = TableSpec(
    "gold_corrected_daily_kpis_revisions",
    "Gold from each batch's newest payload of a hotel and day.",
    cluster_by=HOTEL_DAY_KEYS,
    rules=tuple(replace(rule, action=Action.WARN) for rule in GOLD.rules),
    properties=GOLD.properties,
)


def maintain_corrected_gold(
    warehouse: Warehouse, files_df: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Upsert a possibly out-of-order stream of landed files and return the resulting table.

    Each micro-batch writes one row per hotel-day it contains, enriched with the stored silver hotels and the silver
    reservations for those days. Rows carry their payload's arrival time, so an older payload processed later never
    supersedes a newer one. ``rebuild`` reprocesses all files, which compacts the revisions.
    """
    version = get_or_create_version(warehouse.table(CORRECTED_GOLD), rebuild)
    hotels_df = warehouse.table(SILVER_HOTELS).read()
    reservations = warehouse.table(SILVER_RESERVATIONS).current()

    def build_revisions(payloads_df: DataFrame, days: Days) -> DataFrame:
        gold_df = prepare_gold(
            payloads_df, hotels_df, booking_rollup(reservations.read(days=days))
        )
        return gold_df.withColumn(IS_LIVE, ~violates_any(GOLD.rules, Action.DROP))

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        newest_first = [desc(name) for name in ARRIVAL_ORDER]
        with cached(
            first_per_key(
                filter_keyed_payloads(parse_landed_files(batch_df)),
                HOTEL_DAY_KEYS,
                newest_first,
            )
        ) as payloads_df:
            version.append(
                build_revisions(
                    payloads_df, collect_epoch_days(payloads_df, "metric_date")
                ),
                batch,
            )

    version.start_empty(build_revisions(parse_landed_files(files_df), []).schema)
    run_and_publish(files_df, version, process_batch)
    return publish_latest_view(
        version, "gold_corrected_daily_kpis", HOTEL_DAY_KEYS, ARRIVAL_ORDER
    )

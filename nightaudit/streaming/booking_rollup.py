"""Maintain booked revenue per hotel and check-in date from the booking system's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from nightaudit.operators.changes import (
    NOT_DELETED,
    newest_changes,
    snapshot_as_changes,
)
from nightaudit.operators.dedup import first_per_key
from nightaudit.operators.joins import semi_join
from nightaudit.operators.layout import cached, collect_epoch_days
from nightaudit.operators.quality import Action, violates_any
from nightaudit.operators.sieve import prefilter_for_join
from nightaudit.plans.bronze import HOTEL_DAY_KEYS
from nightaudit.plans.silver import IS_BOOKED, SILVER_RESERVATIONS, with_stay_dates
from nightaudit.sources.warehouse import TableVersion, Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.revisions import IS_LIVE, publish_latest_view
from nightaudit.streaming.runner import run_and_publish, get_or_create_version

RESERVATION_KEY = "reservation_id"
VERSION_ORDER = ("change_seq", IS_LIVE)

LIVE_ROLLUP = TableSpec(
    "live_booking_rollup_revisions",
    "Booked revenue, reservations and mean rate per hotel and check-in day, after each batch that changed them.",
    cluster_by=HOTEL_DAY_KEYS,
)
LEDGER = TableSpec(
    "live_booking_ledger",
    "Each time that a reservation entered or left the bookings of a hotel and check-in day.",
    cluster_by=(RESERVATION_KEY,),
    weeks_of="metric_date",
)


def maintain_booking_rollup(
    warehouse: Warehouse,
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    rebuild: bool = False,
) -> DataFrame:
    """Bootstrap from a raw reservation snapshot, apply a possibly out-of-order change stream, and return the rollup.

    Each micro-batch appends its deltas to a ledger, recomputes the affected groups from the ledger entries for those
    days, and appends only those groups. Recomputing instead of subtracting means removed amounts leave no residual
    error. ``rebuild`` restarts from the snapshot, which compacts the revisions.
    """
    rollup = get_or_create_version(warehouse.table(LIVE_ROLLUP), rebuild)
    ledger = rollup.companion(LEDGER)
    ledger.append(
        _to_ledger_entries(snapshot_as_changes(snapshot_df, RESERVATION_KEY)), batch=0
    )
    rollup.append(_aggregate_entries(ledger.read(), batch=0), batch=0)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(
            _to_ledger_entries(newest_changes(batch_df, RESERVATION_KEY))
        ) as entries_df:
            ledger.append(_compute_ledger_deltas(entries_df, ledger), batch)
        deltas_df = ledger.read([batch])
        affected_df = semi_join(
            ledger.read(days=collect_epoch_days(deltas_df, "metric_date")),
            deltas_df,
            HOTEL_DAY_KEYS,
        )
        rollup.append(
            _aggregate_entries(
                _get_latest_entries(affected_df, [*HOTEL_DAY_KEYS, RESERVATION_KEY]),
                batch,
            ),
            batch,
        )

    run_and_publish(changes_df, rollup, process_batch)
    ledger.publish()
    return publish_latest_view(
        rollup, "live_booking_rollup", HOTEL_DAY_KEYS, ["_batch"]
    ).drop("_batch")


def _to_ledger_entries(changes_df: DataFrame) -> DataFrame:
    """Convert reservation changes to the ledger schema, marking those that silver would keep as live."""
    is_live = expr(f"{NOT_DELETED} AND {IS_BOOKED}") & ~violates_any(
        SILVER_RESERVATIONS.rules, Action.DROP
    )
    return with_stay_dates(changes_df).select(
        *(RESERVATION_KEY, "change_seq", "hotel_id", "total_revenue_eur", "adr_eur"),
        col("check_in").alias("metric_date"),
        is_live.eqNullSafe(True).alias(IS_LIVE),
    )


def _compute_ledger_deltas(entries_df: DataFrame, ledger: TableVersion) -> DataFrame:
    """Return entries newer than the ledger's, plus tombstones that remove their live predecessors from their groups.

    Ledger files are sorted by ID, so filtering on the batch's ID range skips files of old, settled reservations.
    """
    min_id, max_id = entries_df.agg(
        F.min(RESERVATION_KEY), F.max(RESERVATION_KEY)
    ).first()
    in_range_df = ledger.read().where(col(RESERVATION_KEY).between(min_id, max_id))
    matched_df = prefilter_for_join(in_range_df, entries_df, [RESERVATION_KEY]).join(
        entries_df.select(RESERVATION_KEY), RESERVATION_KEY, "left_semi"
    )
    previous_df = _get_latest_entries(matched_df, [RESERVATION_KEY]).select(
        RESERVATION_KEY, struct("change_seq", IS_LIVE, *HOTEL_DAY_KEYS).alias("before")
    )
    updates_df = entries_df.join(previous_df, RESERVATION_KEY, "left").where(
        "before.change_seq IS NULL OR before.change_seq < change_seq"
    )
    tombstones_df = updates_df.where(f"before.{IS_LIVE}").select(
        RESERVATION_KEY, "change_seq", "before.hotel_id", "before.metric_date"
    )
    return updates_df.drop("before").unionByName(
        tombstones_df.withColumn(IS_LIVE, lit(False)), allowMissingColumns=True
    )


def _get_latest_entries(entries_df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(entries_df, keys, [desc(name) for name in VERSION_ORDER])


def _aggregate_entries(entries_df: DataFrame, batch: int) -> DataFrame:
    aggregated_df = entries_df.groupBy(*HOTEL_DAY_KEYS).agg(
        expr(f"sum(total_revenue_eur) FILTER (WHERE {IS_LIVE}) AS booked_revenue_eur"),
        expr(f"count_if({IS_LIVE}) AS reservations_count"),
        expr(f"avg(adr_eur) FILTER (WHERE {IS_LIVE}) AS avg_booking_adr_eur"),
    )
    return aggregated_df.selectExpr(
        "*", f"reservations_count > 0 AS {IS_LIVE}", f"bigint({batch}) AS _batch"
    )

"""Apply change data capture (CDC) logs to the source tables and propagate the changes to gold.

Deletes are stored as tombstones, in the same way as rows dropped by a quality rule. They are hidden from readers but
retained so they take precedence over older, late-arriving changes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from nightaudit.jobs.medallion import Medallion
from nightaudit.operators import changes as log
from nightaudit.operators.quality import Action, Rule
from nightaudit.session import run_in_parallel
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Table, Warehouse
from nightaudit.sources.writer import TableSpec, unsorted_writes

DROP_DELETED_RULES = (Rule("not_deleted", log.NOT_DELETED, Action.DROP),)

CURRENT_HOTELS = TableSpec(
    "current_hotels",
    "The hotel master as of its latest change.",
    rules=DROP_DELETED_RULES,
)
CURRENT_RESERVATIONS = TableSpec(
    "current_reservations",
    "The reservations as of the booking system's latest change.",
    rules=DROP_DELETED_RULES,
)
HOTEL_VERSIONS = TableSpec(
    "hotel_versions",
    "Every version of every hotel, and when it held.",
    rules=DROP_DELETED_RULES,
)


class CdcSource(NamedTuple):
    """The snapshot table, change log table and key column of a CDC source."""

    snapshot: str
    changes: str
    key: str


HOTELS = CdcSource("hotels", "hotel_changes", "hotel_id")
RESERVATIONS = CdcSource("reservations", "reservation_changes", "reservation_id")


class CurrentSources(NamedTuple):
    """Hotels and reservations with all changes applied. ``stamp`` is a fingerprint that changes when either does."""

    hotels: DataFrame
    reservations: DataFrame
    stamp: str


def merge_into_current(
    table: Table,
    source: CdcSource,
    inputs: Inputs,
    change_logs: Inputs,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge a change log into a table and return its non-deleted rows.

    The table is initialized from the snapshot on the first run, on a full refresh, and when the snapshot files change.
    """
    return log.drop_deleted_rows(
        _merge_change_log(
            table,
            source,
            inputs,
            change_logs,
            full_refresh,
            log.snapshot_as_changes,
            log.merge_changes,
        )
    )


def merge_into_history(
    table: Table,
    source: CdcSource,
    inputs: Inputs,
    change_logs: Inputs,
    full_refresh: bool = False,
) -> DataFrame:
    """Like ``merge_into_current``, but for a history table that keeps every row version (SCD Type 2)."""
    history_df = _merge_change_log(
        table,
        source,
        inputs,
        change_logs,
        full_refresh,
        log.snapshot_as_history,
        log.merge_history,
    )
    return history_df.select(
        *inputs.read(source.snapshot).columns,
        "change_seq",
        "valid_from",
        "valid_to",
        "is_current",
    )


def merge_sources(
    warehouse: Warehouse,
    inputs: Inputs,
    change_logs: Inputs,
    full_refresh: bool = False,
) -> CurrentSources:
    """Update hotels and reservations from the snapshots in ``inputs`` and the changes in ``change_logs``."""
    hotels_table = warehouse.table(CURRENT_HOTELS)
    reservations_table = warehouse.table(CURRENT_RESERVATIONS)
    with unsorted_writes(warehouse.spark):
        merged_dfs = run_in_parallel(
            warehouse.spark,
            lambda: merge_into_current(
                hotels_table, HOTELS, inputs, change_logs, full_refresh
            ),
            lambda: merge_into_current(
                reservations_table, RESERVATIONS, inputs, change_logs, full_refresh
            ),
        )
    return CurrentSources(
        *merged_dfs,
        f"{hotels_table.current().label}+{reservations_table.current().label}",
    )


def update_gold_from_logs(
    warehouse: Warehouse, inputs: Inputs, full_refresh: bool = False
) -> DataFrame:
    """Merge both change logs, clean the results, and refresh gold from them and the stored silver payloads."""
    medallion = Medallion(warehouse)
    sources = merge_sources(warehouse, inputs, inputs, full_refresh)
    run_in_parallel(
        warehouse.spark,
        lambda: medallion.refresh_hotels(sources.hotels, sources.stamp),
        lambda: medallion.refresh_reservations(
            sources.reservations, sources.stamp, ids_are_unique=True
        ),
    )
    return medallion.refresh_gold()


def _merge_change_log(
    table: Table,
    source: CdcSource,
    inputs: Inputs,
    change_logs: Inputs,
    full_refresh: bool,
    init_fn: Callable[[DataFrame, str], DataFrame],
    merge_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Merge a change log into a table, initializing it from the snapshot if needed.

    Each version's origin fingerprints the snapshot and change log files, so unchanged inputs skip the rewrite.
    """
    snapshot_prefix = f"{inputs.stamp(source.snapshot)}+"
    if (
        full_refresh
        or not table.exists()
        or not (table.current().origin() or "").startswith(snapshot_prefix)
    ):
        table.replace(
            init_fn(inputs.read(source.snapshot), source.key), snapshot_prefix
        )
    fingerprint = snapshot_prefix + change_logs.stamp(source.changes)
    return table.replace(
        merge_fn(
            table.current().read_with_dropped(),
            change_logs.read(source.changes),
            source.key,
        ),
        fingerprint,
    )

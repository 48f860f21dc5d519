"""Apply a change data capture (CDC) log of inserts, updates and deletes to a snapshot.

Each log row has ``change_seq`` (higher is newer), ``change_type`` and ``commit_ts``, followed by the full after-image
of the row. Snapshot rows use the same schema with nulls in those three columns, so they rank as older than any change.
Deletes are retained as tombstones, so logs can be replayed or arrive out of order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last, lit

from nightaudit.operators.dedup import first_per_key, greatest_per_key
from nightaudit.operators.joins import fits_broadcast
from nightaudit.operators.sequences import with_lead
from nightaudit.operators.sieve import should_prefilter, split_by_known_keys

LOG_COLUMNS = {
    "change_seq": "bigint",
    "change_type": "string",
    "commit_ts": "timestamp",
}
NOT_DELETED = "change_type IS DISTINCT FROM 'DELETE'"


def snapshot_as_changes(snapshot: DataFrame, key: str) -> DataFrame:
    """Deduplicate a snapshot by key and convert it to the change log schema."""
    null_log_cols = [
        lit(None).cast(data_type).alias(name) for name, data_type in LOG_COLUMNS.items()
    ]
    return greatest_per_key(snapshot, [key]).select(*null_log_cols, "*")


def newest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_seq`` for each key, including deletes."""
    return first_per_key(changes, [key], [desc_nulls_last("change_seq")])


def drop_deleted_rows(changes: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the CDC metadata columns."""
    return changes.where(NOT_DELETED).drop(*LOG_COLUMNS)


def merge_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert changes into the current state, keeping the latest row for each key."""
    return _merge(current, changes, key, newest_changes)


def version_history(changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per distinct change.

    ``valid_from`` is the change's commit time, and ``valid_to`` is the commit time of the key's next change.
    """
    return _with_validity(
        with_lead(changes.distinct(), key, "change_seq", "commit_ts", "valid_to")
    )


def snapshot_as_history(snapshot: DataFrame, key: str) -> DataFrame:
    """Build the initial ``version_history`` from a snapshot, before any changes are applied."""
    return _with_validity(
        snapshot_as_changes(snapshot, key).withColumn(
            "valid_to", lit(None).cast("timestamp")
        )
    )


def merge_history(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes into an existing ``version_history``."""
    return _merge(history, changes, key, version_history)


def _with_validity(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "*", "commit_ts AS valid_from", "valid_to IS NULL AS is_current"
    )


def _merge(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    resolve: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Merge changes into the existing rows, using ``resolve`` to reconcile the versions of each key.

    Rows with unchanged keys skip the shuffle where possible. They are identified by a broadcast join if the changed
    keys are small enough, or else by a prefilter. Its false positives are harmless, as those rows resolve unchanged.
    """
    changed_keys = changes.select(key).distinct()
    if fits_broadcast(changed_keys):
        matched, unmatched = (
            df.join(broadcast(changed_keys), key, how)
            for how in ("left_semi", "left_anti")
        )
    elif should_prefilter(df):
        matched, unmatched = split_by_known_keys(df, changes, [key])
    else:
        return resolve(df.select(*changes.columns).unionByName(changes), key)
    return resolve(
        matched.select(*changes.columns).unionByName(changes), key
    ).unionByName(unmatched)

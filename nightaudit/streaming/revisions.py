"""Merge-on-read tables: a stream appends only changed rows, and readers select the latest revision per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from nightaudit.operators.dedup import first_per_key
from nightaudit.sources.catalog import quote_identifier
from nightaudit.sources.warehouse import TableVersion

# False for a tombstone, a revision that deletes its key.
IS_LIVE = "_is_live"


def get_latest_revisions(
    revisions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest revision per key by ``order_by``, omitting keys whose latest revision is a tombstone."""
    return (
        first_per_key(revisions_df, keys, [desc(name) for name in order_by])
        .where(IS_LIVE)
        .drop(IS_LIVE)
    )


def publish_latest_view(
    version: TableVersion, view_name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Expose a published table's latest revisions as a SQL view and return them. See ``get_latest_revisions``."""
    newest_first = ", ".join(f"{column} DESC" for column in order_by)
    version.spark.sql(f"""
        CREATE OR REPLACE VIEW {quote_identifier(version.table.warehouse.namespace, view_name)} AS
        SELECT * EXCEPT ({IS_LIVE}, _place) FROM (
            SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {newest_first}) AS _place
            FROM {version.table.catalog_name}
        ) WHERE _place = 1 AND {IS_LIVE}
    """)
    return get_latest_revisions(version.read(), keys, order_by)

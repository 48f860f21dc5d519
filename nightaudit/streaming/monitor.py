"""Hourly volume, data quality and latency metrics for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, desc, expr

from nightaudit.functions.dates import utc_date, utc_hour
from nightaudit.operators.dedup import first_per_key
from nightaudit.plans.bronze import parse_landed_files
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.runner import run_and_publish, get_or_create_version

FEED_HEALTH = TableSpec(
    "feed_health",
    "Files, faults and delays per UTC hour of arrival.",
    period_by="trunc(landed_on, 'month')",
)


def compute_hourly_health(bronze_df: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Aggregate batch or streaming input by UTC arrival hour. Delay is measured from each file's business date."""
    files_df = bronze_df.withColumns(
        {"hour_start": utc_hour("landed_at"), "landed_on": utc_date("landed_at")}
    )
    with_delay_df = files_df.withColumn(
        "delay", datediff("landed_on", "metric_date").cast("bigint")
    )
    return with_delay_df.groupBy("landed_on", "hour_start").agg(
        expr("count(*) AS files"),
        expr("count_if(is_corrupt) AS corrupt_files"),
        expr(
            "count_if(NOT is_corrupt AND (hotel_id IS NULL OR metric_date IS NULL)) AS keyless_files"
        ),
        expr("count_if(occupancy_rate NOT BETWEEN 0 AND 1) AS out_of_range_files"),
        count_if(col("delay") > late_after_days).alias("late_files"),
        expr("max(delay) AS max_delay_days"),
    )


def monitor_feed(
    warehouse: Warehouse, files_df: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Update the hourly health metrics from a stream of landed files and return them.

    State is one row per hour regardless of volume, so no watermark is needed and late files are always counted.
    """
    hourly_df = compute_hourly_health(parse_landed_files(files_df))
    version = get_or_create_version(warehouse.table(FEED_HEALTH), rebuild)
    version.start_empty(hourly_df.schema)
    run_and_publish(
        hourly_df,
        version,
        lambda updates_df, batch: version.merge(
            updates_df, batch, _get_latest_hourly_counts
        ),
        "update",
    )
    return version.read().drop("landed_on")


def _get_latest_hourly_counts(hours: DataFrame) -> DataFrame:
    """Return the latest row per hour. File counts only increase, so the row with the highest count is the latest."""
    return first_per_key(hours, ["hour_start"], [desc("files")])

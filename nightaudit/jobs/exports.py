"""Export payloads as JSON files for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, json_tuple, regexp_extract

from nightaudit.functions.dates import date_parts, parse_date, utc_date
from nightaudit.operators.layout import use_all_cores
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, PAYLOAD_COLUMNS
from nightaudit.sources.json_folders import (
    archive_json_objects,
    read_json_tree,
    write_json_folders,
)


def export_payloads(payloads_df: DataFrame, output_dir: str) -> DataFrame:
    """Write clean payloads by year, month and day, overwriting only affected partitions, and read the export back."""
    partition_cols = date_parts("metric_date")
    write_json_folders(
        payloads_df.select(*PAYLOAD_COLUMNS).withColumns(partition_cols),
        output_dir,
        list(partition_cols),
    )
    lines_df = payloads_df.sparkSession.read.text(output_dir, recursiveFileLookup=True)
    return lines_df.select(
        json_tuple("value", *HOTEL_DAY_KEYS).alias(*HOTEL_DAY_KEYS),
        *(
            regexp_extract("_metadata.file_path", f".*/{name}=([0-9]+)/", 1).alias(
                f"path_{name}"
            )
            for name in partition_cols
        ),
        col("value").alias("payload"),
    ).withColumn("metric_date", parse_date(col("metric_date")))


def archive_payloads(files_df: DataFrame, archive_dir: str) -> DataFrame:
    """Compact the landed payloads that are JSON objects into partitions by arrival month, and read the archive back."""
    dated_df = use_all_cores(files_df, "file_path").withColumns(
        date_parts(utc_date("landed_at"))
    )
    archive_json_objects(dated_df, "body", archive_dir, ["year", "month"])
    return read_json_tree(
        files_df.sparkSession, archive_dir, as_text=["hotel_id", "metric_date"]
    )

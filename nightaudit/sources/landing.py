"""A landing zone that compacts each day's payloads into a few large JSON Lines files.

Each line represents one landed file: its ``file_path`` in the hotel/day layout, ``landed_at``, and its raw ``body``,
which may be invalid JSON. The physical file count therefore scales with data volume, not the number of hotels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nightaudit.functions.dates import Period
from nightaudit.functions.paths import folder_day
from nightaudit.sources.inputs import MAX_BATCH_BYTES, SCHEMAS, get_batch_limit_options
from nightaudit.sources.json_folders import write_json_folders
from nightaudit.sources.storage import Storage

LINE_SCHEMA = SCHEMAS["landed_files"]


class LandingZone:
    """Compacted payload files under ``root``, with one ``request_date=`` partition per business day.

    Full fetches are written under ``latest``, and each backfill run writes to its own sibling directory.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.storage = Storage(spark, root)
        self.latest = f"{root}/latest"
        self.storage.make_folder(self.latest)

    def files(self, period: Period) -> DataFrame:
        """Read the landed files under ``latest`` for a period, pruning all other date partitions."""
        lines = self.spark.read.schema(f"{LINE_SCHEMA}, request_date date").json(
            self.latest
        )
        return lines.where(period.contains("request_date")).drop("request_date")

    def stream(self, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream all existing and new files in the landing zone."""
        reader = self.spark.readStream.schema(LINE_SCHEMA).options(
            **get_batch_limit_options(batch_bytes)
        )
        return reader.json(self.root, recursiveFileLookup=True)

    def add(self, files: DataFrame, delivery_id: int) -> None:
        """Atomically append files as a new delivery. Idempotent: an existing delivery is left unchanged."""
        target_dir = f"{self.root}/delivery-{delivery_id:06d}"
        staging_dir = f"{self.root}/_staging-{uuid.uuid4().hex}"
        if not self.storage.exists(target_dir):
            self._write(files, staging_dir, replace=False)
            self.storage.rename(staging_dir, target_dir)

    def replace(self, files: DataFrame, period: Period) -> None:
        """Upsert a period's files into ``latest`` by ``file_path``, preserving all other files."""
        if self.storage.find(self.latest, "request_date=*"):
            files = files.unionByName(
                self.files(period).join(
                    files.select("file_path"), "file_path", "left_anti"
                )
            )
        self._write(files, self.latest, replace=True)

    def _write(self, files: DataFrame, path: str, replace: bool) -> None:
        write_json_folders(
            files.withColumn("request_date", folder_day("file_path")),
            path,
            ["request_date"],
            replace,
        )

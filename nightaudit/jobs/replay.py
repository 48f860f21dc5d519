"""Replay an archive of landed files as a sequence of scheduled runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, size, unix_seconds

from nightaudit.operators.layout import MIN_SCAN_SPLIT_BYTES, use_all_cores
from nightaudit.session import scratch_folder
from nightaudit.sources.inputs import MAX_BATCH_BYTES, get_batch_limit_options
from nightaudit.sources.storage import Storage

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def scheduled_run_times(archive: DataFrame, interval: timedelta) -> list[datetime]:
    """Return epoch-aligned cutoff times that split an archive into fixed-interval runs, skipping empty runs."""
    time_buckets = archive.select(
        floor(unix_seconds("landed_at") / interval.total_seconds())
    ).distinct()
    return [
        EPOCH + bucket * interval for (bucket,) in sorted(time_buckets.collect())[1:]
    ]


def replay_runs(
    archive: DataFrame,
    run_times: Sequence[datetime],
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield a run ID and file stream for each run time, plus a final run for the remaining files.

    The archive is partitioned by run in a single pass. Before each run, its partition is moved into the stream's
    source directory.
    """
    spark = archive.sparkSession
    storage = Storage(spark, scratch_folder(spark, "replay"))
    staging_dir = f"{storage.root}/waiting"
    source_dir = f"{storage.root}/inbox"
    cutoffs = array(*map(lit, run_times)).cast("array<timestamp>")
    run_id_col = size(F.filter(cutoffs, lambda cutoff: cutoff <= col("landed_at"))) + 1
    writer = (
        use_all_cores(archive, "file_path")
        .withColumn("run", run_id_col)
        .write.partitionBy("run")
    )
    # Keep row groups small: an archive sorted by arrival yields few files per run, and tasks cannot split a row group.
    writer.option("parquet.block.size", MIN_SCAN_SPLIT_BYTES // 2).parquet(staging_dir)
    storage.make_folder(source_dir)
    for run_id in range(1, len(run_times) + 2):
        if storage.exists(f"{staging_dir}/run={run_id}"):
            storage.rename(f"{staging_dir}/run={run_id}", f"{source_dir}/run-{run_id}")
        reader = spark.readStream.schema(archive.schema).options(
            **get_batch_limit_options(batch_bytes)
        )
        yield run_id, reader.parquet(source_dir, recursiveFileLookup=True)

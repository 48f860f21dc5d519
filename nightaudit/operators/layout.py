"""Helpers for partitioning, file sizing and materialization."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    greatest,
    lit,
    rand,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    when,
)

from nightaudit.session import scratch_folder

MIN_SCAN_SPLIT_BYTES = 4 << 20
TARGET_FILE_BYTES = 128 << 20
# Rows are much larger in memory than on disk. The task count is capped because unknown sizes get a huge estimate.
STORED_BYTES_PER_TASK = 8 << 20
MAX_TASKS = 2_000
SAMPLED_KEYS_PER_RANGE = 200
# Minimum on-disk row size assumed when sizing ranges, since compression does not reduce the memory needed to sort.
MIN_ROW_BYTES = 32


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The estimate is huge if the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_file_count(rows: DataFrame) -> int:
    """Estimate the number of output files at the target file size."""
    return estimated_bytes(rows) // TARGET_FILE_BYTES + 1


def use_all_cores(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small for the scan to give each core a split."""
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, unique_key)
        if estimated_bytes(rows) < cores * MIN_SCAN_SPLIT_BYTES
        else rows
    )


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Estimate the task count for small rows that are slow to process, bounding the work a task retry repeats."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // rows_per_task + 1,
    )


def repartition_for_tasks(
    rows: DataFrame, rows_per_task: int, unique_key: str
) -> DataFrame:
    """Repartition materialized rows into the number of partitions given by ``estimate_task_count``."""
    return rows.repartition(estimate_task_count(rows, rows_per_task), unique_key)


def is_large(rows: DataFrame) -> bool:
    """Return whether the estimated size exceeds what one task should hold in memory."""
    return estimated_bytes(rows) > STORED_BYTES_PER_TASK


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count that bounds partition size and is a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * (
        min(estimated_bytes(rows) // STORED_BYTES_PER_TASK, MAX_TASKS) // cores + 1
    )


def repartition_by_sampled_ranges(
    rows: DataFrame, keys: Sequence[Column], sample_source: DataFrame
) -> DataFrame:
    """Range-partition by the keys, evaluating the input once instead of twice as ``repartitionByRange`` does.

    Range bounds are sampled from ``sample_source``, a materialized DataFrame with a similar key distribution. Only its
    keys are read, and they affect only the number and balance of the partitions.
    """
    key = struct(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
    num_partitions, bounds = _compute_range_bounds(
        sample_source, key, estimate_partition_count(sample_source)
    )
    with_range = rows.withColumns({"_key": key, "_range": lit(0)})
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate = col("_range") + (1 << bit)
        meets_lower_bound = col("_key") >= get(bounds, candidate - 1)
        with_range = with_range.withColumn(
            "_range", when(meets_lower_bound, candidate).otherwise(col("_range"))
        )
    return (
        with_range.drop("_key").repartitionById(num_partitions, "_range").drop("_range")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back, so they are computed once and survive executor loss."""
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_epoch_days(rows: DataFrame, day: str) -> list[int | None]:
    """Collect a date column's distinct values as days since the Unix epoch. Dates are few enough to collect safely."""
    return [
        epoch_day for (epoch_day,) in rows.select(unix_date(day)).distinct().collect()
    ]


def partition_into_blocks(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into consecutive blocks of about equal size, with the partition id in ``_block``.

    Range bounds are sampled, so the result is materialized to ensure that all readers see the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def file_ranges(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``lowest`` key, ``highest`` key and ``row_count`` of each non-empty source file."""
    key = struct(*keys)
    path = col("_metadata.file_path")
    ranges = scan_df.groupBy(path.alias("_file")).agg(
        # collect_set makes Spark use hash aggregation, with one entry per file. Otherwise each task would sort its rows.
        collect_set(path)[0].alias("file_path"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
        count("*").alias("row_count"),
    )
    return ranges.drop("_file")


def _compute_range_bounds(
    rows: DataFrame, key: Column, min_ranges: int
) -> tuple[int, Column]:
    """Return the number of equal ranges needed to limit rows per range, and a constant array of their boundary keys.

    The row count is estimated from the sample size, which avoids a separate counting pass.
    """
    fraction = min(1.0, SAMPLED_KEYS_PER_RANGE * MIN_ROW_BYTES / STORED_BYTES_PER_TASK)
    sample = rows.sample(fraction, seed=0).select(key.alias("key"))
    capped_sample = sample.orderBy(rand(seed=1)).limit(
        SAMPLED_KEYS_PER_RANGE * MAX_TASKS
    )
    sorted_keys = capped_sample.agg(
        sort_array(collect_list("key")).alias("keys"),
        greatest(ceil(count("*") / SAMPLED_KEYS_PER_RANGE), lit(min_ranges)).alias(
            "ranges"
        ),
    )
    range_starts = "transform(sequence(0L, ranges - 1), at -> get(keys, int(at * size(keys) div ranges)))"
    bounds = sorted_keys.selectExpr(
        "ranges", f"slice({range_starts}, 2, int(ranges)) AS cuts"
    )
    num_ranges, bounds_json = bounds.select("ranges", to_json("cuts")).first()
    return num_ranges, from_json(lit(bounds_json), bounds.schema["cuts"].dataType)

"""Exactly-once streaming writes to a table.

Spark's checkpoint replays a batch with the same ID and rows, and a table version writes each batch number only once.
The checkpoint is stored inside the version, so a rebuild resets both stream progress and table data.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from nightaudit.session import setting
from nightaudit.sources.warehouse import Table, TableVersion

BatchWriter = Callable[[DataFrame, int], None]


def get_or_create_version(table: Table, rebuild: bool = False) -> TableVersion:
    """Return the published version to resume, or a new version for a first run or a rebuild."""
    return table.current() if table.exists() and not rebuild else table.next_version()


def state_store_partitions(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Set the state store partition count for streams started in this context, by default at most one per core.

    Every state store commits its own files in every batch, even when empty. A resumed stream keeps its original count.
    """
    key = "spark.sql.shuffle.partitions"
    return setting(
        spark,
        key,
        str(
            num_partitions
            or min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)
        ),
    )


def run_available_now(
    stream: DataFrame,
    version: TableVersion,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Pass all new rows to ``write_batch`` in micro-batches numbered from 1, then stop the stream."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        if version.has_batch(batch):
            # Stateful operators must fully process a replayed batch, even though its rows are already written.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, batch)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", version.checkpoint).start().awaitTermination()


def run_and_publish(
    stream: DataFrame,
    version: TableVersion,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Run the stream with ``run_available_now`` and publish the version.

    Each batch is visible to readers as soon as it is written. A rebuild becomes visible only once it completes.
    """
    is_rebuild = (
        version.table.exists() and version.table.current().number != version.number
    )

    def write_and_publish(batch_df: DataFrame, batch: int) -> None:
        write_batch(batch_df, batch)
        if not is_rebuild:
            version.publish()

    run_available_now(stream, version, write_and_publish, output_mode)
    version.publish()

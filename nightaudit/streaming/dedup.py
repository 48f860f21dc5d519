"""Deduplicate streaming payloads, either against the full history or within a watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, pmod, timestamp_seconds

from nightaudit.operators.joins import anti_join
from nightaudit.operators.layout import collect_epoch_days
from nightaudit.plans.bronze import BRONZE_ONLY_COLUMNS, HOTEL_DAY_KEYS
from nightaudit.plans.silver import (
    ARRIVAL_ORDER,
    filter_keyed_payloads,
    prepare_payloads,
)
from nightaudit.sources.warehouse import Table, TableVersion
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.runner import (
    run_and_publish,
    state_store_partitions,
    get_or_create_version,
)

INGESTION_DELAY = "1 hour"
RESEND_SALT_BUCKETS = 256

DEDUPLICATED_PAYLOADS = TableSpec(
    "payloads_without_resends", "Payloads, less those resent within the hour."
)


def get_first_unseen_payloads(
    bronze_df: DataFrame,
    target: TableVersion,
    order_by: Sequence[Column | str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the first payload per hotel-day missing from ``target``, scanning only its keys for the input's weeks."""
    first_payloads_df = prepare_payloads(bronze_df, order_by)
    if target.is_empty():
        return first_payloads_df
    return anti_join(
        first_payloads_df,
        target.read_with_dropped(collect_epoch_days(bronze_df, "metric_date")),
        HOTEL_DAY_KEYS,
    )


def append_first_payloads(
    bronze: Table, silver: Table, order_by: Sequence[Column | str] = ARRIVAL_ORDER
) -> None:
    """Append the first payload of each new hotel-day in bronze to silver.

    Deduplication runs against the target table. A state store would retain every hotel-day indefinitely and keep an
    arbitrary row of a batch rather than the first. The watermark only reports progress, so late rows are never dropped.
    Bronze batches follow input file order, which may differ from arrival order, so all new rows form one micro-batch.
    """
    source = bronze.current()
    version = silver.version_from(source.label)
    stream_df = source.stream().drop(*BRONZE_ONLY_COLUMNS)
    version.start_empty(stream_df.schema)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        key_source = source.read() if version.is_empty() else None
        version.keyed_like(key_source).append(
            get_first_unseen_payloads(batch_df, version, order_by), batch
        )

    run_and_publish(
        stream_df.withWatermark("_ingested_ts", INGESTION_DELAY), version, process_batch
    )


def deduplicate_resends(
    bronze_stream_df: DataFrame,
    target: Table,
    watermark_delay: str = "1 hour",
    rebuild: bool = False,
    stores: int | None = None,
) -> None:
    """Deduplicate an arrival-ordered payload stream by hotel-day within the watermark and append it to ``target``.

    A salted first pass reduces skew from heavily resent hotel-days before their rows are shuffled to a single task. If
    the cluster will scale up later, set ``stores`` (the number of state store partitions) on the first run.
    """
    # The watermark starts at the Unix epoch, so a file from a machine with an unset clock would be treated as late.
    event_time = greatest("landed_at", timestamp_seconds(lit(1)))
    payloads_df = (
        filter_keyed_payloads(bronze_stream_df)
        .withColumn("_clock", event_time)
        .withWatermark("_clock", watermark_delay)
    )
    salted_df = payloads_df.withColumn(
        "_salt", pmod(F.hash("_file_path"), lit(RESEND_SALT_BUCKETS))
    )
    partially_deduplicated_df = salted_df.dropDuplicatesWithinWatermark(
        [*HOTEL_DAY_KEYS, "_salt"]
    ).drop("_salt")
    deduplicated_df = partially_deduplicated_df.dropDuplicatesWithinWatermark(
        list(HOTEL_DAY_KEYS)
    ).drop("_clock")
    version = get_or_create_version(target, rebuild)
    version.start_empty(deduplicated_df.schema)
    with state_store_partitions(target.spark, stores):
        run_and_publish(deduplicated_df, version, version.append)


def count_resends(bronze_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Count payloads per hotel-day before (``received``) and after (``passed``) deduplication."""
    received_df = filter_keyed_payloads(bronze_df).selectExpr(
        *HOTEL_DAY_KEYS, "false AS is_stored"
    )
    combined_df = received_df.unionByName(
        deduplicated_df.selectExpr(*HOTEL_DAY_KEYS, "true AS is_stored")
    )
    count_exprs = expr("count_if(NOT is_stored) AS received"), expr(
        "count_if(is_stored) AS passed"
    )
    return combined_df.groupBy(*HOTEL_DAY_KEYS).agg(*count_exprs)

"""Backfill gaps in the stored history without a full rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from nightaudit.functions.dates import Period
from nightaudit.functions.paths import request_order
from nightaudit.jobs.fetching import FETCH_LOG, fetch_missing
from nightaudit.jobs.medallion import Medallion
from nightaudit.operators.layout import repartition_for_tasks
from nightaudit.plans import fanout
from nightaudit.sources.file_tree import FILES_PER_TASK, write_files
from nightaudit.sources.service import Service
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.ingest import Feed
from nightaudit.streaming.runner import get_or_create_version

REFETCH_LOG = replace(
    FETCH_LOG,
    name="refetch_log",
    description="Every request for a gap, with its outcome.",
)
REFETCH_RESULTS = TableSpec(
    "refetch_results", "For each finished refetch, how far each missing hotel-day got."
)


def backfill_gaps(
    warehouse: Warehouse,
    control: DataFrame,
    service: Service,
    period: Period,
    landing_root: str,
    feed: Feed,
) -> DataFrame:
    """Fetch the hotel-days in ``period`` missing from silver, load them through to gold, and return the status of each.

    Response bodies are written with run-specific file names under ``landing_root``, which must be covered by the
    ``feed`` that bronze ingests. If the previous backfill was interrupted, this call resumes it. Otherwise it retries
    the remaining gaps.
    """
    results = get_or_create_version(warehouse.table(REFETCH_RESULTS))
    days = period.day_numbers()
    run_id = max(results.last_batch(), 0) + 1
    medallion = Medallion(warehouse, first_by=request_order("_file_path"))

    requests = fanout.plan_requests(control, medallion.hotels.read(), period)
    outcomes = fetch_missing(
        warehouse.table(REFETCH_LOG), requests, service, period, run_id
    )
    files = fanout.delivered_files(outcomes, f"refetch-{run_id}.json")
    write_files(
        repartition_for_tasks(files, FILES_PER_TASK, "file_path"), landing_root
    ).count()

    medallion.refresh_payloads(feed, run_id=run_id)
    gold = medallion.refresh_gold().where(period.contains("metric_date"))
    results.append(
        fanout.refetch_results(
            outcomes, medallion.payloads.current().read(days=days), gold
        ),
        run_id,
    )
    results.publish()
    return results.read([run_id])

"""The end-to-end daily pipeline, from the source systems to the headline KPIs."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nightaudit.functions.dates import Period
from nightaudit.functions.paths import request_order
from nightaudit.jobs.change_capture import merge_sources
from nightaudit.jobs.fetching import FETCH_LOG, fetch_all, fetch_missing
from nightaudit.jobs.loading import load_sources
from nightaudit.jobs.medallion import Medallion
from nightaudit.operators.metrics import MetricView
from nightaudit.plans.fanout import delivered_files, plan_requests
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.questions import compute_headline_kpis
from nightaudit.plans.silver import clean_hotels
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.landing import LandingZone
from nightaudit.sources.metric_store import open_metrics, publish_metrics
from nightaudit.sources.service import Service
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.runner import get_or_create_version

DAILY_RUNS = TableSpec(
    "daily_runs",
    "Each finished run of the daily job: its work, table sizes and headline figures.",
)


def run_daily_job(
    inputs: Inputs,
    service: Service,
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date,
    history_days: int,
    full_refresh: bool = True,
    change_logs: Inputs | None = None,
) -> DataFrame:
    """Load the sources, fetch and land payloads, refresh bronze through gold, publish measures and report KPIs.

    A full refresh refetches the entire history window to pick up revised data and rebuilds all tables. An incremental
    run fetches and ingests only the days missing from silver and skips unchanged sources. If ``change_logs`` is given,
    its changes are first merged into hotels and reservations.

    Returns this run's row from ``daily_runs``. A failed task stops downstream tasks, and the run number only advances
    once that row is written, so an interrupted job can simply be rerun. Each warehouse needs its own landing directory.
    """
    period = Period.days_before(as_of, history_days)
    landing_zone = LandingZone(warehouse.spark, landing_dir)
    run_log = get_or_create_version(warehouse.table(DAILY_RUNS))
    fetch_log = warehouse.table(FETCH_LOG)
    run_no = max(run_log.last_batch(), 0) + 1

    fingerprint = None if full_refresh else inputs.stamp("hotels", "reservations")
    sources = load_sources(warehouse, inputs, only_changed=not full_refresh)
    hotels_df = sources["hotels"]
    reservations_df = sources["reservations"]
    if change_logs:
        hotels_df, reservations_df, fingerprint = merge_sources(
            warehouse, inputs, change_logs, full_refresh
        )

    requests_df = plan_requests(
        sources["control_endpoints"], clean_hotels(hotels_df), period
    )
    if full_refresh:
        fetch_results_df = fetch_all(fetch_log, requests_df, service, run_no)
        landing_zone.replace(delivered_files(fetch_results_df), period)
    else:
        fetch_results_df = fetch_missing(
            fetch_log, requests_df, service, period, run_no
        )
        landing_zone.add(
            delivered_files(fetch_results_df, f"metrics-{run_no}.json"), run_no
        )

    # A run's files land at the same time, so request order breaks ties between payloads for the same hotel-day.
    medallion = Medallion(warehouse, first_by=request_order("_file_path"))
    medallion.refresh(
        landing_zone.stream(),
        hotels_df,
        reservations_df,
        full_refresh,
        run_no,
        fingerprint,
        ids_are_unique=bool(change_logs),
    )

    publish_metrics(warehouse, HOTEL_KPIS)
    summary_df = _build_run_summary(
        fetch_results_df, medallion, open_metrics(warehouse, HOTEL_KPIS.name)
    )
    run_log.append(
        summary_df.select(
            lit(run_no).cast("bigint").alias("run_no"), lit(as_of).alias("as_of"), "*"
        ),
        run_no,
    )
    run_log.publish()
    return run_log.read([run_no])


def _build_run_summary(
    fetch_results_df: DataFrame, medallion: Medallion, view: MetricView
) -> DataFrame:
    """Combine fetch statistics, table row counts and headline KPIs into a single row."""
    fetch_stats_df = fetch_results_df.selectExpr(
        "count(attempts) AS requests",
        "coalesce(sum(attempts), 0) AS calls",
        "count_if(delivered) AS files_landed",
    )
    tables = {
        "bronze": medallion.bronze,
        "silver": medallion.payloads,
        "gold": medallion.gold,
    }
    row_count_dfs = [
        table.read().selectExpr(f"count(*) AS {layer}_rows")
        for layer, table in tables.items()
    ]
    summary_dfs = [
        fetch_stats_df,
        *row_count_dfs,
        compute_headline_kpis(view, "total_reservations"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))

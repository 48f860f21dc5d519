"""The command line: run a job against a warehouse, or a named query against the raw tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightaudit import queries
from nightaudit.functions.dates import Period
from nightaudit.jobs.alerting import check_alerts
from nightaudit.jobs.change_capture import update_gold_from_logs
from nightaudit.jobs.daily import run_daily_job
from nightaudit.jobs.dashboard import refresh_dashboard
from nightaudit.jobs.fetching import fetch_into_folders
from nightaudit.jobs.live import LIVE_TABLES
from nightaudit.jobs.medallion import Medallion
from nightaudit.jobs.refetch import backfill_gaps
from nightaudit.operators.metrics import MetricDefinition
from nightaudit.plans.fanout import plan_requests
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.plans.landing import inventory
from nightaudit.plans.silver import clean_hotels
from nightaudit.queries.defaults import HISTORY_DAYS
from nightaudit.session import build_session
from nightaudit.sources.file_tree import read_files
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.metric_store import open_metrics, publish_metrics
from nightaudit.sources.service import HttpService, RecordedService, Service
from nightaudit.sources.warehouse import Warehouse
from nightaudit.streaming.ingest import stream_tree

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the sources, fetch and land payloads, refresh bronze to gold and publish the measures."""
    inputs = Inputs(spark, options.data)
    warehouse = _create_warehouse(spark, options)
    full = not options.incremental
    service = _create_service(inputs, options)
    logs = inputs if options.change_logs else None
    return run_daily_job(
        inputs,
        service,
        warehouse,
        options.landing,
        options.as_of,
        options.history_days,
        full,
        logs,
    )


def fanout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch payloads into one JSON file per hotel and day, and take stock of the folder tree."""
    inputs = Inputs(spark, options.data)
    period = Period.days_before(options.as_of, options.history_days)
    requests = plan_requests(
        inputs.read("control_endpoints"), clean_hotels(inputs.read("hotels")), period
    )
    fetch_into_folders(requests, _create_service(inputs, options), options.landing)
    return inventory(read_files(spark, options.landing))


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh bronze, silver and gold from the files that have landed."""
    inputs = Inputs(spark, options.data)
    warehouse = _create_warehouse(spark, options)
    files = (
        partial(stream_tree, options.json_tree)
        if options.json_tree
        else inputs.stream("landed_files")
    )
    medallion = Medallion(warehouse)
    if options.change_logs:
        medallion.refresh_payloads(files, options.full, options.run_id)
        update_gold_from_logs(warehouse, inputs, options.full)
    else:
        medallion.refresh_from(inputs, files, options.full, options.run_id)
    return medallion.row_accounts()


def refetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch the days that a warehouse built from a tree of JSON files lacks, land them there and take them to gold."""
    inputs = Inputs(spark, options.data)
    period = Period.days_before(options.as_of, options.history_days)
    control = inputs.read("control_endpoints")
    feed = partial(stream_tree, options.landing)
    return backfill_gaps(
        _create_warehouse(spark, options),
        control,
        _create_service(inputs, options),
        period,
        options.landing,
        feed,
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring a table that a stream keeps current up to date. Some of them read the stored bronze or silver tables."""
    return LIVE_TABLES[options.table](
        _create_warehouse(spark, options), Inputs(spark, options.data), options.full
    )


def quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show what each quality rule counted while the current tables were written."""
    return Medallion(_create_warehouse(spark, options)).quality_log()


def publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create or replace a metric definition, and evaluate all its measures."""
    warehouse = _create_warehouse(spark, options)
    definition = (
        MetricDefinition.from_file(options.definition)
        if options.definition
        else HOTEL_KPIS
    )
    publish_metrics(warehouse, definition)
    return open_metrics(warehouse, definition.name).measure()


def measure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate published measures at any grain."""
    view = open_metrics(_create_warehouse(spark, options), options.view)
    return view.where(options.where).measure(*options.measures, by=options.by)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the dashboard's datasets from the published measures."""
    warehouse = _create_warehouse(spark, options)
    return refresh_dashboard(warehouse, open_metrics(warehouse, HOTEL_KPIS.name))


def alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the alerts on the published measures, log which were raised or cleared, and show the log's newest first."""
    log = check_alerts(
        _create_warehouse(spark, options),
        options.revpar_drop,
        options.nps_below,
        options.cancellations_over,
    )
    return log.orderBy("run_no", ascending=False)


def ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a named question, alert or dashboard dataset from the published measures."""
    return queries.run_view_query(
        _create_warehouse(spark, options), options.name, **dict(options.parameters)
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query straight from the raw tables."""
    return queries.get_named_queries()[options.name](spark, options.data)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print the start of its result or write all of it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightaudit").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _parameter(text: str) -> tuple[str, object]:
    """Read ``name=value``. The value is a number or other JSON, or else a date, or else text."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _create_service(inputs: Inputs, options: argparse.Namespace) -> Service:
    if options.recorded:
        return RecordedService(inputs.read("endpoint_responses"))
    return HttpService(
        json.loads(options.headers.read_text()) if options.headers else {}
    )


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightaudit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, data: bool = False, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        if data:
            sub.add_argument("--data", required=True, help="folder of the raw tables")
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            sub.add_argument(
                "--namespace",
                default="hotel_performance",
                help="their namespace in the catalog",
            )
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        sub.add_argument("--show", type=int, default=50, help="rows to print")
        return sub

    sub = _add_fetch_options(add(daily, data=True))
    sub.add_argument(
        "--incremental",
        action="store_true",
        help="fetch and ingest only what is missing",
    )
    sub.add_argument(
        "--change-logs",
        action="store_true",
        help="merge the hotel and reservation change logs first",
    )

    _add_fetch_options(add(fanout, data=True, warehouse=False))
    _add_fetch_options(add(refetch, data=True))

    sub = add(refresh, data=True)
    sub.add_argument(
        "--full",
        action="store_true",
        help="rebuild from all files instead of adding the new ones",
    )
    sub.add_argument(
        "--change-logs",
        action="store_true",
        help="merge the hotel and reservation change logs first",
    )
    sub.add_argument(
        "--json-tree",
        help="ingest this folder tree of JSON files instead of the landed_files table",
    )
    sub.add_argument(
        "--run-id",
        type=int,
        default=1,
        help="number to stamp on the rows that this run ingests",
    )

    sub = add(stream, data=True)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument(
        "--full",
        action="store_true",
        help="rebuild from all input, which folds the revisions in",
    )

    add(quality)
    add(publish).add_argument(
        "--definition",
        help="TOML, JSON or YAML file; by default the built-in hotel measures",
    )

    sub = add(measure)
    sub.add_argument("measures", nargs="*", help="by default all")
    sub.add_argument("--by", nargs="+", default=[], help="dimensions to group by")
    sub.add_argument("--where", default="true", help="SQL condition on dimensions")
    sub.add_argument(
        "--view", default=HOTEL_KPIS.name, help="name of the published definition"
    )

    add(dashboard)

    sub = add(alerts)
    sub.add_argument(
        "--revpar-drop",
        type=float,
        default=15,
        help="percent of RevPAR lost from one week to the next",
    )
    sub.add_argument(
        "--nps-below", type=float, default=50, help="guest score of a week"
    )
    sub.add_argument(
        "--cancellations-over", type=int, default=30, help="cancellations of a day"
    )

    sub = add(ask)
    sub.add_argument("name", choices=queries.get_view_queries())
    sub.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        help="such as hotel_id=H-7 or as_of=2024-06-07",
    )

    sub = add(query, data=True, warehouse=False)
    sub.add_argument(
        "name",
        choices=queries.get_named_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {function.__doc__}"
        for name, function in queries.get_named_queries().items()
    )
    return parser


def _add_fetch_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--landing", required=True, help="folder in which payloads are landed"
    )
    sub.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day after the last to fetch",
    )
    sub.add_argument(
        "--history-days", type=int, default=HISTORY_DAYS, help="how many days to fetch"
    )
    sub.add_argument(
        "--recorded",
        action="store_true",
        help="replay endpoint_responses instead of calling the service",
    )
    sub.add_argument(
        "--headers",
        type=Path,
        help="JSON file with the HTTP headers to send for each auth method",
    )
    return sub

"""Evaluate alerts after a refresh, logging only state changes to avoid duplicate notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from nightaudit.plans.alerts import alert_events, active_alerts
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.sources.metric_store import open_metrics
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.runner import get_or_create_version

ALERT_LOG = TableSpec("alert_log", "Each time that an alert was raised or cleared.")
LOG_SCHEMA = "run_no bigint, alert_name string, hotel_id string, period_start date, event string, alert_value double"


def check_alerts(
    warehouse: Warehouse,
    revpar_drop_pct: float = 15,
    min_nps: float = 50,
    max_cancellations: int = 30,
) -> DataFrame:
    """Evaluate alerts on the published measures, append state changes to the alert log, and return the full log.

    ``run_no`` starts at 1. The log is the only persisted state, so rerunning on unchanged metrics appends no rows.
    """
    alert_log = get_or_create_version(warehouse.table(ALERT_LOG))
    alert_log.start_empty(StructType.fromDDL(LOG_SCHEMA))
    run_no = alert_log.last_batch() + 1
    active_df = active_alerts(
        open_metrics(warehouse, HOTEL_KPIS.name),
        revpar_drop_pct,
        min_nps,
        max_cancellations,
    )
    alert_log.append(
        alert_events(active_df, alert_log.read()).select(
            lit(run_no).cast("bigint").alias("run_no"), "*"
        ),
        run_no,
    )
    alert_log.publish()
    return alert_log.read()

"""Changes to previously reported data: restated payloads and updates to a hotel's room count or market segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from nightaudit.functions.dates import utc_date
from nightaudit.operators.changes import NOT_DELETED, snapshot_as_changes
from nightaudit.operators.joins import join_as_of_day
from nightaudit.operators.quality import enforce_rules
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, PAYLOAD_COLUMNS, PAYLOAD_FIELDS
from nightaudit.plans.gold import GOLD, with_kpis
from nightaudit.plans.silver import ARRIVAL_ORDER, filter_keyed_payloads

METRIC_FIELDS = sorted(
    field.name for field in PAYLOAD_FIELDS if field.kind in ("bigint", "double")
)


def get_latest_payloads(bronze: DataFrame) -> DataFrame:
    """Return all fields of the latest payload per hotel-day, with the payload count as ``deliveries``."""
    payload = struct(
        *ARRIVAL_ORDER,
        *(name for name in PAYLOAD_COLUMNS if name not in HOTEL_DAY_KEYS),
    )
    grouped = filter_keyed_payloads(bronze).groupBy(*HOTEL_DAY_KEYS)
    latest = grouped.agg(
        F.max(payload).alias("latest"), count("*").alias("deliveries")
    ).select("*", "latest.*")
    return latest.select(*PAYLOAD_COLUMNS, "_file_path", "landed_at", "deliveries")


def find_restatements(bronze: DataFrame) -> DataFrame:
    """Find hotel-days whose first and latest payloads differ in any metric, using a single aggregation."""
    payload = struct(*ARRIVAL_ORDER, *METRIC_FIELDS)
    first_and_latest = (
        filter_keyed_payloads(bronze)
        .groupBy(*HOTEL_DAY_KEYS)
        .agg(F.min(payload).alias("first"), F.max(payload).alias("latest"))
    )
    changed_fields_sql = ", ".join(
        f"if(first.{name} <=> latest.{name}, NULL, '{name}')" for name in METRIC_FIELDS
    )
    compared = first_and_latest.selectExpr(
        *HOTEL_DAY_KEYS,
        f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
        "first.landed_at AS first_landed_at",
        "latest.landed_at AS latest_landed_at",
        "first.daily_revenue_eur AS first_revenue_eur",
        "latest.daily_revenue_eur AS latest_revenue_eur",
        "latest.daily_revenue_eur - first.daily_revenue_eur AS revenue_change_eur",
    )
    return compared.where("changed_fields != ''")


def compute_point_in_time_kpis(
    payloads: DataFrame, raw_hotels: DataFrame, hotel_changes: DataFrame
) -> DataFrame:
    """Compute RevPAR and the GOP proxy using each hotel's room count and segment as of the end of the day (UTC)."""
    changes = snapshot_as_changes(raw_hotels, "hotel_id").unionByName(hotel_changes)
    versions = changes.select(
        "hotel_id",
        utc_date("commit_ts").alias("metric_date"),
        "change_seq",
        "change_type",
        "market_segment",
        "rooms",
    )
    reported = payloads.select(*HOTEL_DAY_KEYS, "occupancy_rate", "daily_revenue_eur")
    hotel_days = join_as_of_day(
        reported, versions, "hotel_id", "metric_date", "change_seq"
    ).where(NOT_DELETED)
    return enforce_rules(with_kpis(hotel_days), GOLD.rules).select(
        *HOTEL_DAY_KEYS,
        "change_seq",
        "market_segment",
        "rooms_total",
        "daily_revenue_eur",
        "revpar_eur",
        "gop_proxy_eur",
    )

"""Data quality reports: rule results, plus checks that row-level rules cannot express."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit

from nightaudit.functions.json_text import to_json_record
from nightaudit.functions.numbers import round_for_comparison
from nightaudit.functions.text import trim_and_upper_ascii
from nightaudit.operators import quality
from nightaudit.operators.dedup import find_duplicate_keys
from nightaudit.operators.stacking import union_with_label
from nightaudit.plans import gold, silver
from nightaudit.plans.bronze import HOTEL_DAY_KEYS, PAYLOAD_COLUMNS
from nightaudit.sources.writer import TableSpec

QUARANTINE = TableSpec(
    "quarantine",
    "Every row that a rule dropped from silver or gold, with the rules it broke.",
)

# Check name -> (reported value, expected value, absolute tolerance).
CONSISTENCY_CHECKS = {
    "capacity": ("rooms_total", "rooms", 0),
    "occupancy": ("occupancy_rate", "try_divide(rooms_occupied, rooms_total)", 0.001),
    "revenue": ("daily_revenue_eur", "rooms_occupied * adr_eur", 1),
}


class CheckedTable(NamedTuple):
    """A table, its rows before rule enforcement, and the column that identifies a row in reports."""

    table: TableSpec
    rows: DataFrame
    row_key: str


def build_checked_tables(
    first_payloads: DataFrame, hotels: DataFrame, reservations: DataFrame
) -> list[CheckedTable]:
    """Build the silver and gold rule inputs from each hotel-day's first payload and the raw hotels and reservations."""
    facts = gold.prepare_gold(
        quality.enforce_rules(first_payloads, silver.SILVER_PAYLOADS.rules),
        silver.clean_hotels(hotels),
        gold.booking_rollup(silver.clean_reservations(reservations)),
    )
    return [
        CheckedTable(silver.SILVER_HOTELS, silver.prepare_hotels(hotels), "hotel_id"),
        CheckedTable(
            silver.SILVER_RESERVATIONS,
            silver.prepare_reservations(reservations),
            "reservation_id",
        ),
        CheckedTable(silver.SILVER_PAYLOADS, first_payloads, "_file_path"),
        CheckedTable(gold.GOLD, facts, "_file_path"),
    ]


def count_rule_results(tables: Sequence[CheckedTable]) -> DataFrame:
    """Count passing and failing rows for every rule of every table."""
    return union_with_label(
        "table_name",
        {table.name: quality.rule_report(df, table.rules) for table, df, _ in tables},
    )


def get_rule_warnings(tables: Sequence[CheckedTable]) -> DataFrame:
    """Return one row per ``WARN`` rule violation, excluding dropped rows."""
    reports = {
        table.name: quality.warned_rows(df, table.rules).selectExpr(
            "rule_name", f"{key} AS row_key", "hotel_id"
        )
        for table, df, key in tables
        if quality.filter_rules_by_action(table.rules, quality.Action.WARN)
    }
    return union_with_label("table_name", reports)


def get_quarantined_rows(tables: Sequence[CheckedTable]) -> DataFrame:
    """Return dropped rows with their failed rules. Rows are serialized to ``row_json`` so all tables share a schema."""
    reports = {
        table.name: quality.dropped_rows(df, table.rules).select(
            col(key).alias("row_key"),
            "hotel_id",
            array_join("failed_rules", ",").alias("failed_rules"),
            to_json_record(*df.columns).alias("row_json"),
        )
        for table, df, key in tables
        if quality.filter_rules_by_action(table.rules, quality.Action.DROP)
    }
    return union_with_label("table_name", reports)


def find_orphan_hotel_ids(
    hotels: DataFrame,
    reservations: DataFrame,
    payloads: DataFrame,
    endpoints: DataFrame,
) -> DataFrame:
    """Find hotel ids referenced by clean reservations, clean payloads or endpoints but missing from the hotel master.

    ``likely_hotel_id`` is a master id that differs only in case or surrounding spaces. Each source is aggregated to one
    row per id before the join, so a high-volume hotel does not cause skew.
    """
    sources = {
        silver.SILVER_RESERVATIONS.name: reservations.selectExpr(
            "hotel_id", "total_revenue_eur AS revenue"
        ),
        silver.SILVER_PAYLOADS.name: payloads.selectExpr(
            "hotel_id", "daily_revenue_eur AS revenue"
        ),
        "control_endpoints": endpoints.selectExpr(
            "hotel_id", "cast(NULL AS double) AS revenue"
        ),
    }
    totals = expr("count(*) AS row_count"), expr("sum(revenue) AS revenue_eur")
    referenced_ids = (
        union_with_label("source_table", sources)
        .groupBy("source_table", "hotel_id")
        .agg(*totals)
    )
    orphans = referenced_ids.join(
        hotels.select("hotel_id").distinct(), "hotel_id", "left_anti"
    )
    id_lookup = hotels.groupBy(trim_and_upper_ascii("hotel_id").alias("spelling")).agg(
        F.min("hotel_id").alias("likely_hotel_id")
    )
    matched = orphans.withColumn("spelling", trim_and_upper_ascii("hotel_id")).join(
        id_lookup, "spelling", "left"
    )
    return matched.select(*referenced_ids.columns, "likely_hotel_id")


def duplicate_keys(
    hotels: DataFrame, reservations: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Report duplicate keys in the raw hotel master, raw reservations and bronze payloads."""
    payloads = silver.filter_keyed_payloads(bronze).select(*PAYLOAD_COLUMNS)
    null_date = lit(None).cast("date")
    duplicates = {
        "hotels": (find_duplicate_keys(hotels, ["hotel_id"]), "hotel_id", null_date),
        "reservations": (
            find_duplicate_keys(reservations, ["reservation_id"]),
            "reservation_id",
            null_date,
        ),
        "bronze_web_metrics": (
            find_duplicate_keys(payloads, HOTEL_DAY_KEYS),
            "hotel_id",
            col("metric_date"),
        ),
    }
    reports = {
        name: df.select(
            col(key).alias("key_id"), key_date.alias("key_date"), "copies", "versions"
        )
        for name, (df, key, key_date) in duplicates.items()
    }
    return union_with_label("table_name", reports)


def find_inconsistencies(payloads: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return one row per clean payload and failed consistency check. Checks with a null value are skipped."""
    checks = ", ".join(
        f"named_struct('check_name', '{name}', 'reported', double({reported}), 'expected', double({expected}), "
        f"'allowance', double({tolerance}))"
        for name, (reported, expected, tolerance) in CONSISTENCY_CHECKS.items()
    )
    with_capacity = payloads.join(
        hotels.select("hotel_id", "rooms"), "hotel_id", "left"
    )
    comparisons = with_capacity.selectExpr(*HOTEL_DAY_KEYS, f"inline(array({checks}))")
    return comparisons.where(
        round_for_comparison(expr("abs(reported - expected)")) > col("allowance")
    ).drop("allowance")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct count of its first column, and total null count."""
    profiles = {
        name: df.selectExpr(
            "count(*) AS row_count",
            f"count(DISTINCT `{df.columns[0]}`) AS key_count",
            f"coalesce(sum({' + '.join(f'int(`{column}` IS NULL)' for column in df.columns)}), 0) AS null_cells",
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)

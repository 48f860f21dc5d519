"""Refresh the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from nightaudit.operators.layout import collect_epoch_days
from nightaudit.operators.quality import Action, violates_any
from nightaudit.operators.stacking import union_with_label
from nightaudit.plans import bronze, gold, silver
from nightaudit.session import run_in_parallel
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Table, Warehouse
from nightaudit.streaming.dedup import append_first_payloads
from nightaudit.streaming.ingest import Feed, ingest_files


class Medallion:
    """The five medallion tables. Silver keeps the first payload per hotel-day, ordered by ``first_by``."""

    def __init__(
        self,
        warehouse: Warehouse,
        first_by: Sequence[Column | str] = silver.ARRIVAL_ORDER,
    ) -> None:
        self.spark = warehouse.spark
        self.first_by = first_by
        self.bronze = warehouse.table(bronze.BRONZE)
        self.hotels = warehouse.table(silver.SILVER_HOTELS)
        self.reservations = warehouse.table(silver.SILVER_RESERVATIONS)
        self.payloads = warehouse.table(silver.SILVER_PAYLOADS)
        self.gold = warehouse.table(gold.GOLD)

    def refresh(
        self,
        files: Feed,
        hotels: DataFrame,
        reservations: DataFrame,
        full: bool = False,
        run_id: int = 1,
        fingerprint: str | None = None,
        ids_are_unique: bool = False,
    ) -> None:
        """Ingest newly landed files, or reprocess all files if ``full`` is set, and update gold.

        The three silver tables are built in parallel. If one fails, it keeps its previous contents and gold is skipped.
        ``fingerprint`` identifies the state of the raw hotels and reservations. While it is unchanged, only a full
        refresh rebuilds their silver tables.
        """
        fingerprint = None if full else fingerprint
        run_in_parallel(
            self.spark,
            lambda: self.refresh_payloads(files, full, run_id),
            lambda: self.refresh_hotels(hotels, fingerprint),
            lambda: self.refresh_reservations(
                reservations, fingerprint, ids_are_unique
            ),
        )
        self.refresh_gold()

    def refresh_from(
        self,
        inputs: Inputs,
        files: Feed | None = None,
        full: bool = False,
        run_id: int = 1,
    ) -> None:
        """Refresh from a directory of raw tables. ``files`` defaults to its ``landed_files`` stream."""
        files = inputs.stream("landed_files") if files is None else files
        fingerprint = inputs.stamp("hotels", "reservations")
        self.refresh(
            files,
            inputs.read("hotels"),
            inputs.read("reservations"),
            full,
            run_id,
            fingerprint,
        )

    def refresh_payloads(
        self, files: Feed, full: bool = False, run_id: int = 1
    ) -> DataFrame:
        """Stream landed files into bronze, and bronze into silver."""
        ingest_files(files, self.bronze, run_id, rebuild=full)
        append_first_payloads(self.bronze, self.payloads, self.first_by)
        return self.payloads.read()

    def refresh_hotels(
        self, hotels: DataFrame, fingerprint: str | None = None
    ) -> DataFrame:
        """Rebuild the silver hotels table from the raw hotel master data."""
        return self.hotels.replace(silver.prepare_hotels(hotels), fingerprint)

    def refresh_reservations(
        self,
        reservations: DataFrame,
        fingerprint: str | None = None,
        ids_are_unique: bool = False,
    ) -> DataFrame:
        """Rebuild the silver reservations table from the raw reservations."""
        table = self.reservations.keyed_like(silver.with_stay_dates(reservations))
        return table.replace(
            silver.prepare_reservations(reservations, ids_are_unique), fingerprint
        )

    def refresh_gold(self) -> DataFrame:
        """Rebuild gold if a silver table was rebuilt. Otherwise append only the new hotel-days from silver."""
        payloads = self.payloads.current()
        hotels = self.hotels.current()
        reservations = self.reservations.current()
        version = self.gold.version_from(
            f"{payloads.label}+{hotels.label}+{reservations.label}"
        )
        pending_batches = range(version.last_batch() + 1, payloads.last_batch() + 1)
        if pending_batches:
            hotel_days = payloads.read(pending_batches)
            bookings = gold.booking_rollup(
                reservations.read(days=collect_epoch_days(hotel_days, "metric_date"))
            )
            version.keyed_like(hotel_days).append(
                gold.prepare_gold(hotel_days, hotels.read(), bookings),
                pending_batches[-1],
            )
        version.publish()
        return version.read()

    def row_accounts(self) -> DataFrame:
        """Return checked, dropped, warned and stored row counts per table, computed from the persisted data."""
        return union_with_label(
            "table_name",
            {table.spec.name: _summarize_row_counts(table) for table in self._tables()},
        )

    def quality_log(self) -> DataFrame:
        """Return the pass and fail counts per rule, as recorded when the current table versions were written."""
        return union_with_label(
            "table_name",
            {
                table.spec.name: table.current().quality_log()
                for table in self._tables()
            },
        )

    def _tables(self) -> tuple[Table, ...]:
        return self.bronze, self.hotels, self.reservations, self.payloads, self.gold


def _summarize_row_counts(table: Table) -> DataFrame:
    version = table.current()
    has_warning = violates_any(table.spec.rules, Action.WARN)
    stored = version.read().select(lit(True).alias("kept"), has_warning.alias("warned"))
    return stored.unionByName(
        version.quarantine().selectExpr("false AS kept", "false AS warned")
    ).selectExpr(
        "count(*) AS rows_checked",
        "count_if(NOT kept) AS rows_dropped",
        "count_if(warned) AS rows_warned",
        "count_if(kept) AS rows_stored",
    )

"""Bronze, silver and gold as lazy plans over the raw tables, for queries that cannot wait for a refresh."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators.metrics import MetricView
from nightaudit.plans import bronze, gold, silver
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import Warehouse

# A query's data source: a directory of raw tables, or a metric view such as one published in a warehouse.
Source = str | MetricView


def resolve_metric_view(spark: SparkSession, source: Source) -> MetricView:
    """Return ``source`` if it is a metric view; otherwise build one from the raw tables in that directory."""
    return source if isinstance(source, MetricView) else Layers(spark, source).kpis


class Layers:
    """Lazy DataFrames matching the output of a full refresh. Spark prunes tables and columns a query does not read."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.inputs = Inputs(spark, data_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        """The rows of ``bronze_web_metrics``."""
        return bronze.parse_landed_files(self.inputs.read("landed_files"))

    @cached_property
    def hotels(self) -> DataFrame:
        """The rows of ``silver_hotels``."""
        return silver.clean_hotels(self.inputs.read("hotels"))

    @cached_property
    def reservations(self) -> DataFrame:
        """The rows of ``silver_reservations``."""
        return silver.clean_reservations(self.inputs.read("reservations"))

    @cached_property
    def payloads(self) -> DataFrame:
        """The rows of ``silver_daily_web_metrics``."""
        return silver.clean_payloads(self.bronze)

    @cached_property
    def bookings(self) -> DataFrame:
        """Cleaned reservations aggregated per hotel and check-in date."""
        return gold.booking_rollup(self.reservations)

    @cached_property
    def gold(self) -> DataFrame:
        """The rows of ``gold_hotel_daily_kpis``."""
        return gold.clean_gold(self.payloads, self.hotels, self.bookings)

    @cached_property
    def kpis(self) -> MetricView:
        """The metric view over gold."""
        return gold.HOTEL_KPIS.over(self.gold)

    def store_gold(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the gold table without writing the upstream layers, and return the stored rows."""
        return warehouse.table(gold.GOLD).replace(
            gold.prepare_gold(self.payloads, self.hotels, self.bookings)
        )

"""Named queries. Each takes a SparkSession and the directory of raw tables, and returns a DataFrame.

Queries that write tables use the cluster's shared directory. With a ``namespace``, they overwrite or resume from the
output of earlier calls; without one, they start from scratch. Queries whose second parameter is named ``source`` also
accept a published metric view instead of the directory, in which case they read only the stored gold table.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.sources.metric_store import open_metrics
from nightaudit.sources.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not module_info.ispkg
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_view_queries() -> dict[str, Query]:
    """Return the named queries that can run against a published metric view."""
    return {
        name: query
        for name, query in get_named_queries().items()
        if "source" in inspect.signature(query).parameters
    }


def run_view_query(warehouse: Warehouse, name: str, **parameters: object) -> DataFrame:
    """Run a query from ``get_view_queries`` against the warehouse's published metric view. No tables are written."""
    return get_view_queries()[name](
        warehouse.spark, open_metrics(warehouse, HOTEL_KPIS.name), **parameters
    )

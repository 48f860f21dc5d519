"""Materialize the dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from nightaudit.operators.metrics import MetricView
from nightaudit.operators.stacking import union_with_label
from nightaudit.plans.dashboard import TABS
from nightaudit.session import run_in_parallel
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec


def refresh_dashboard(warehouse: Warehouse, view: MetricView) -> DataFrame:
    """Overwrite each dataset and return its row count and total revenue for reconciliation.

    A view over a stored table is pinned to one version, even if the table is refreshed concurrently.
    """
    write_tasks = {
        dataset.__name__: partial(_store, warehouse, view, tab, dataset)
        for tab, datasets in TABS.items()
        for dataset in datasets
    }
    return union_with_label(
        "dataset_name",
        dict(
            zip(
                write_tasks,
                run_in_parallel(warehouse.spark, *write_tasks.values()),
                strict=True,
            )
        ),
    )


def _store(
    warehouse: Warehouse,
    view: MetricView,
    tab: str,
    dataset: Callable[[MetricView], DataFrame],
) -> DataFrame:
    spec = TableSpec(
        dataset.__name__, dataset.__doc__ or "", properties={"dashboard_tab": tab}
    )
    written_df = warehouse.table(spec).replace(dataset(view))
    revenue_expr = (
        "sum(total_revenue_eur)"
        if "total_revenue_eur" in written_df.columns
        else "double(NULL)"
    )
    return written_df.selectExpr(
        "count(*) AS row_count", f"{revenue_expr} AS revenue_eur"
    )

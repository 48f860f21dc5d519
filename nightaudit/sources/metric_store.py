"""Store metric definitions in the warehouse so that every consumer evaluates the same measures."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql.functions import lit

from nightaudit.operators.metrics import MetricDefinition, MetricView
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec


def publish_metrics(warehouse: Warehouse, definition: MetricDefinition) -> None:
    """Validate a metric definition against its source, then create or replace it as a single-row table."""
    _build_metric_view(warehouse, definition).measure(by=list(definition.dimensions))
    definition_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(json.dumps(asdict(definition))).alias("definition")
    )
    spec = TableSpec(
        definition.name,
        definition.description,
        properties={"source": definition.source},
    )
    warehouse.table(spec).replace(definition_df)


def open_metrics(warehouse: Warehouse, name: str) -> MetricView:
    """Load a published definition as a metric view pinned to the current version of its source table."""
    definition_row = warehouse.table(TableSpec(name)).read().first()
    return _build_metric_view(
        warehouse, MetricDefinition(**json.loads(definition_row.definition))
    )


def _build_metric_view(
    warehouse: Warehouse, definition: MetricDefinition
) -> MetricView:
    """Build a view over the source table in this warehouse, ignoring any catalog or namespace qualifier."""
    return definition.over(
        warehouse.table(TableSpec(definition.source.rpartition(".")[2])).read()
    )

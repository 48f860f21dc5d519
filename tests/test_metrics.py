"""Tests for the metric layer."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from nightaudit.operators.metrics import MetricDefinition
from nightaudit.plans.gold import HOTEL_KPIS
from nightaudit.sources.metric_store import open_metrics, publish_metrics
from nightaudit.sources.writer import TableSpec
from tests.samples import make_df, collect_tuples

SALES = MetricDefinition(
    "sales_view",
    source="some_catalog.some_namespace.sales",
    dimensions={"shop": "shop", "initial": "left(shop, 1)"},
    measures={"takings": "sum(amount)", "sales": "count(*)"},
    description="It's what the shops took.",
)


@pytest.fixture
def sales(spark):
    return make_df(
        spark, "shop string, amount bigint", ("ab", 1), ("ac", 2), ("b", 4), (None, 8)
    )


def test_weighted_and_unweighted_occupancy_differ(spark):
    daily_df = make_df(
        spark,
        "rooms_occupied int, rooms_total int, occupancy_pct double",
        (10, 10, 100.0),
        (10, 90, 100 / 9),
    )
    kpis_df = HOTEL_KPIS.over(daily_df).measure(
        "portfolio_occupancy_pct", "avg_occupancy_pct"
    )
    assert collect_tuples(kpis_df) == [(20.0, pytest.approx(55.6, abs=0.05))]


def test_filters_and_groups_by_computed_dimensions(sales):
    view = SALES.over(sales)
    assert collect_tuples(view.measure("takings", by=["initial"])) == [
        (None, 8),
        ("a", 3),
        ("b", 4),
    ]
    assert collect_tuples(view.where("initial = 'a'").measure(by=["shop"])) == [
        ("ab", 1, 1),
        ("ac", 2, 1),
    ]


def test_rejects_unknown_measures_and_dimensions(sales):
    view = SALES.over(sales)
    with pytest.raises(ValueError, match="Unknown measures: profit"):
        view.measure("profit")
    with pytest.raises(ValueError, match="Unknown dimensions: amount"):
        view.measure(by=["amount"])
    with pytest.raises(ValueError, match="condition on the dimensions"):
        view.where("amount > 1")


def test_cube_distinguishes_subtotals_from_null_groups_and_always_includes_grand_total(
    sales,
):
    expected = [
        ("all", None, 15, 4),
        ("initial", None, 8, 1),
        ("initial", "a", 3, 2),
        ("initial", "b", 4, 1),
    ]
    assert collect_tuples(SALES.over(sales).cube(by=["initial"])) == expected
    assert collect_tuples(
        SALES.over(sales).where("shop = 'none'").cube(by=["initial"])
    ) == [("all", None, None, 0)]


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_definition_file_accepts_expression_lists(tmp_path, suffix):
    if suffix == "yaml":
        pytest.importorskip("yaml")
    document = {
        "source": "sales",
        "dimensions": [{"name": "d", "expr": "shop"}],
        "measures": {"m": "count(*)"},
    }
    path = tmp_path / f"listed.{suffix}"
    path.write_text(json.dumps(document))
    assert MetricDefinition.from_file(path) == MetricDefinition(
        "listed", "sales", {"d": "shop"}, {"m": "count(*)"}
    )


def test_publish_replaces_definition_only_when_valid(spark, warehouse, sales):
    warehouse.table(TableSpec("sales")).replace(sales)
    publish_metrics(warehouse, SALES)
    assert open_metrics(warehouse, SALES.name).definition == SALES
    assert (
        spark.catalog.getTable(f"{warehouse.namespace}.sales_view").description
        == SALES.description
    )

    publish_metrics(warehouse, replace(SALES, measures={"best": "max(amount)"}))
    with pytest.raises(AnalysisException):
        publish_metrics(warehouse, replace(SALES, measures={"best": "max(missing)"}))
    assert collect_tuples(open_metrics(warehouse, SALES.name).measure()) == [(8,)]

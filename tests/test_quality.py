"""Tests for data quality rules applied to DataFrames without writing tables."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from nightaudit.operators.quality import (
    Action,
    Rule,
    dropped_rows,
    enforce_rules,
    rule_report,
    warned_rows,
)
from tests.samples import make_df, collect_tuples

RULES = (
    Rule("small", "size < 10", Action.WARN),
    Rule("positive", "size > 0", Action.DROP),
    Rule("named", "name IS NOT NULL OR size = 99", Action.DROP),
)
NAME_REQUIRED_RULES = (Rule("has_name", "name IS NOT NULL", Action.FAIL),)


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "name string, size int",
        ("ok", 1),
        ("big", 10),
        ("zero", 0),
        (None, None),
        (None, 99),
    )


def test_report_evaluates_every_rule_on_every_row_and_counts_null_as_violation(rows):
    expected = [
        ("named", "drop", 4, 1),
        ("positive", "drop", 3, 2),
        ("small", "warn", 2, 3),
    ]
    assert collect_tuples(rule_report(rows, RULES)) == expected


def test_rules_split_input_into_retained_and_dropped_rows(rows):
    assert collect_tuples(enforce_rules(rows, RULES)) == [
        (None, 99),
        ("big", 10),
        ("ok", 1),
    ]
    assert collect_tuples(dropped_rows(rows, RULES)) == [
        (None, None, ["named", "positive"]),
        ("zero", 0, ["positive"]),
    ]


def test_warnings_exclude_dropped_rows(rows):
    assert collect_tuples(warned_rows(rows, RULES)) == [
        (None, 99, "small"),
        ("big", 10, "small"),
    ]


def test_fail_rule_raises_even_if_downstream_filter_excludes_invalid_row(rows):
    with pytest.raises(SparkRuntimeException, match="has_name"):
        enforce_rules(rows, NAME_REQUIRED_RULES).where("name = 'ok'").collect()


def test_fail_rule_does_not_propagate_across_join(spark):
    validated_df = enforce_rules(
        spark.range(3).selectExpr("nullif(id, 9) AS name"), NAME_REQUIRED_RULES
    )
    assert collect_tuples(
        spark.range(3).selectExpr("nullif(id, 1) AS name").join(validated_df, "name")
    ) == [(0,), (2,)]


def test_rule_accepts_only_valid_action_strings():
    assert Rule("rule", "true", "drop").action is Action.DROP
    with pytest.raises(ValueError, match="dorp"):
        Rule("rule", "true", "dorp")

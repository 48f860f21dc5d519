"""Named data quality rules that warn, drop rows, or fail a refresh. A null result counts as a violation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    assert_true,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    spark_partition_id,
    when,
)


class Action(StrEnum):
    """The action to take when a row violates a rule."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row of a table should meet."""

    name: str
    condition: str
    action: Action

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    @property
    def violated(self) -> Column:
        """True where the condition is false or null."""
        return expr(f"({self.condition}) IS NOT TRUE")


class RuleViolation(Exception):
    """Raised when rows violate a ``FAIL`` rule. Nothing is published."""

    def __init__(self, table: str, rule: str, rows: int) -> None:
        super().__init__(f"{rows} row(s) of {table} violate the rule {rule}.")
        self.table = table
        self.rule = rule
        self.rows = rows


def filter_rules_by_action(rules: Sequence[Rule], action: Action) -> list[Rule]:
    """Return the rules with the given action, sorted by name."""
    return sorted(
        (rule for rule in rules if rule.action == action), key=lambda rule: rule.name
    )


def violates_any(rules: Sequence[Rule], action: Action) -> Column:
    """Return a predicate that is true if a row violates any rule with the given action."""
    conditions = " AND ".join(
        f"({rule.condition})" for rule in filter_rules_by_action(rules, action)
    )
    return expr(f"({conditions or 'true'}) IS NOT TRUE")


def violated_rule_names(rules: Sequence[Rule], action: Action) -> Column:
    """Return the names of the rules with the given action that a row violates, as a sorted array."""
    names = array(
        *(
            when(rule.violated, rule.name)
            for rule in filter_rules_by_action(rules, action)
        )
    )
    return array_except(names.cast("array<string>"), array(lit(None)))


def enforce_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out rows that violate a ``DROP`` rule, and fail the query if it reads one that violates a ``FAIL`` rule.

    This is the lazy variant, for plans that write nothing. Materialized tables validate and count every row on write.
    """
    for rule in filter_rules_by_action(rules, Action.FAIL):
        # The partition id is nondeterministic, which stops the optimizer from copying this check across a join.
        message = format_string(
            "Partition %d violates the rule %s.", spark_partition_id(), lit(rule.name)
        )
        rows = rows.where(assert_true(~rule.violated, message).isNull())
    for rule in filter_rules_by_action(rules, Action.DROP):
        rows = rows.where(rule.condition)
    return rows


def dropped_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``enforce_rules`` drops, with a ``failed_rules`` array."""
    return rows.where(violates_any(rules, Action.DROP)).withColumn(
        "failed_rules", violated_rule_names(rules, Action.DROP)
    )


def warned_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``enforce_rules`` keeps, once per violated ``WARN`` rule, named in ``rule_name``."""
    flagged = enforce_rules(rows, rules).where(violates_any(rules, Action.WARN))
    return flagged.withColumn(
        "rule_name", explode(violated_rule_names(rules, Action.WARN))
    )


def violation_counters(rules: Sequence[Rule]) -> list[Column]:
    """Return the aggregates ``checked`` (the row count) and ``violations`` (an array with one count per rule)."""
    violations = array(*(count_if(rule.violated) for rule in rules)).cast(
        "array<bigint>"
    )
    return [count("*").alias("checked"), violations.alias("violations")]


def rule_report(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass and fail each rule in a single scan, before any are dropped."""
    names = lit([rule.name for rule in rules])
    actions = lit([rule.action.value for rule in rules])
    counts = rows.agg(*violation_counters(rules)).select(
        "checked", posexplode("violations").alias("at", "failed")
    )
    return counts.select(
        get(names, "at").alias("rule_name"),
        get(actions, "at").alias("rule_action"),
        expr("checked - failed AS passed"),
        "failed",
    )

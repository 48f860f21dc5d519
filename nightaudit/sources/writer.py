"""Apply the table layout, count rule violations and quarantine dropped rows in a single Parquet write."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, when

from nightaudit.operators import quality
from nightaudit.operators.layout import repartition_by_sampled_ranges, is_large
from nightaudit.operators.quality import Action, Rule
from nightaudit.session import setting

KEPT, DROPPED = "_dropped=false", "_dropped=true"
WEEK_COLUMN = "_week"
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, physical layout and data quality rules.

    Each file holds one sorted range of ``cluster_by``, which enables data skipping on those columns. ``spread_by`` is
    a SQL expression that splits a hot key across files, and ``files`` sets the number of files. ``period_by`` is a SQL
    date expression that defines the partitions a merge rewrites. An append-only table may instead be partitioned by
    week of the date column ``weeks_of``, which enables partition pruning when reading specific days.
    ``arrives_scattered`` indicates that the input order is unrelated to the table's; it only affects the sort strategy.
    """

    name: str
    description: str = ""
    cluster_by: tuple[str, ...] = ()
    spread_by: str | None = None
    files: int | None = None
    period_by: str | None = None
    weeks_of: str | None = None
    rules: tuple[Rule, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    arrives_scattered: bool = False


class WriteAudit(NamedTuple):
    """The input row count and per-rule violation counts of a write."""

    rows: int
    violations: Mapping[Rule, int]


def write_audited(
    df: DataFrame, spec: TableSpec, output_dir: str, key_source: DataFrame | None = None
) -> WriteAudit:
    """Write rows to ``KEPT`` and ``DROPPED`` under a new directory. Raise if any row violates an ``Action.FAIL`` rule.

    ``key_source`` is stored data with similar keys. Sampling its range boundaries avoids computing a large table twice.
    """
    week_expr = spec.weeks_of and f"trunc({spec.weeks_of}, 'week')"
    date_partitions = {
        name: expr
        for name, expr in (("_period", spec.period_by), (WEEK_COLUMN, week_expr))
        if expr
    }
    range_keys = [
        F.expr(key)
        for key in (*date_partitions.values(), *spec.cluster_by, spec.spread_by)
        if key
    ]
    if date_partitions and not (spec.cluster_by or spec.files):
        # Date partitions alone need no range shuffle, whose sampling would recompute the input and repeat its calls.
        df = df.withColumns(
            {name: F.expr(expr) for name, expr in date_partitions.items()}
        )
        df = df.hint("rebalance", *date_partitions)
    elif (
        range_keys
        and not spec.files
        and key_source is not None
        and is_large(key_source)
    ):
        df = repartition_by_sampled_ranges(df, range_keys, key_source)
        if spec.arrives_scattered:
            df = _presort_within_partitions(df, range_keys)
    elif range_keys:
        df = (
            df.repartitionByRange(spec.files, *range_keys)
            if spec.files
            else df.repartitionByRange(*range_keys)
        )
    # Observe after the shuffle so that range sampling and task retries do not double-count rows.
    observation = Observation()
    df = df.observe(observation, *quality.violation_counters(spec.rules))

    partition_columns = []
    if quality.filter_rules_by_action(spec.rules, Action.DROP):
        is_dropped = quality.violates_any(spec.rules, Action.DROP)
        failed_rules = when(
            is_dropped, quality.violated_rule_names(spec.rules, Action.DROP)
        )
        df = df.withColumns({"_dropped": is_dropped, "_failed_rules": failed_rules})
        partition_columns.append("_dropped")
    else:
        output_dir = f"{output_dir}/{KEPT}"
    for name, expr in date_partitions.items():
        df = df.withColumn(name, F.expr(expr))
        partition_columns.append(name)
    if spec.cluster_by:
        df = df.sortWithinPartitions(*partition_columns, *spec.cluster_by)
    df.write.options(**COMPRESSION_OPTIONS).partitionBy(*partition_columns).parquet(
        output_dir
    )

    counts = observation.get
    audit = WriteAudit(
        counts["checked"], dict(zip(spec.rules, counts["violations"], strict=True))
    )
    for rule in quality.filter_rules_by_action(spec.rules, Action.FAIL):
        if audit.violations[rule]:
            raise quality.RuleViolation(spec.name, rule.name, audit.violations[rule])
    return audit


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent file writers so that tables without a layout write to ``KEPT`` and ``DROPPED`` unsorted.

    By default, a task keeps one file open at a time and sorts all its rows just to separate the two. The setting is
    session-wide, so enter this context around concurrent steps, not inside them.
    """
    # Spark falls back to sorting as soon as the limit is reached, so set it one above the two output partitions.
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3")


def _presort_within_partitions(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Presort each partition by a hash of the leading keys, improving memory locality to speed up the full sort.

    This step is cheap because sorting by a single integer requires no row comparisons.
    """
    return df.sortWithinPartitions(
        shiftleft(F.hash(keys[0]), 12).bitwiseOR(F.hash(*keys[:2]).bitwiseAND(0xFFF))
    )

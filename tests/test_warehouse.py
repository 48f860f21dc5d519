"""Tests for warehouse tables: publishing, data quality metrics, file layout, appends and merges."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nightaudit.operators.quality import Action, Rule, RuleViolation
from nightaudit.sources.warehouse import Warehouse
from nightaudit.sources.writer import TableSpec
from tests.samples import make_df, collect_tuples

NUMBERS = TableSpec(
    "numbers",
    "The owner's numbers.",
    rules=(
        Rule("known", "id IS NOT NULL", Action.FAIL),
        Rule("small", "id < 3", Action.DROP),
    ),
    properties={"quality": "gold"},
)
DAILY = TableSpec("daily", period_by="trunc(day, 'month')")
MARCH, APRIL = date(2024, 3, 5), date(2024, 4, 5)


def test_replace_updates_data_and_schema_in_catalog(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table_name = f"{warehouse.namespace}.numbers"
    previous_df = table.replace(spark.range(2))
    table.replace(spark.range(2, 5).withColumn("label", lit("x")))
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.table(table_name))
        == [(2, "x")]
    )
    assert spark.catalog.getTable(table_name).description == NUMBERS.description
    assert ("quality", "gold") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )
    assert collect_tuples(previous_df) == [(0,), (1,)]
    assert [folder[-7:] for folder in table.obsolete_folders()] == ["v000001"]


def test_logs_rule_counts_and_quarantines_dropped_rows(spark, warehouse):
    table = warehouse.table(replace(NUMBERS, cluster_by=("id",)))
    table.replace(spark.range(5))
    assert collect_tuples(table.current().quality_log()) == [
        (0, "known", "fail", 5, 0),
        (0, "small", "drop", 3, 2),
    ]
    assert collect_tuples(table.current().quarantine()) == [
        (3, ["small"]),
        (4, ["small"]),
    ]


def test_task_retries_do_not_duplicate_rows_or_quality_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    table = warehouse.table(NUMBERS)
    assert collect_tuples(
        table.replace(
            spark.range(0, 40, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
        )
    ) == [(0,), (1,), (2,)]
    assert collect_tuples(table.current().quality_log(), "passed", "failed") == [
        (3, 37),
        (40, 0),
    ]


def test_failed_refresh_leaves_table_unchanged_and_needs_no_cleanup(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.replace(spark.range(1))
    with pytest.raises(RuleViolation, match="known"):
        table.replace(spark.range(3).selectExpr("nullif(id, 1) AS id"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id")
        )
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.table(table.catalog_name))
        == [(0,)]
    )
    assert collect_tuples(table.replace(spark.range(1, 2))) == [(1,)]


@pytest.mark.parametrize("cluster_by", [(), ("id",)])
@pytest.mark.parametrize("condition", ["false", "id < 0", "id > 5"])
def test_replace_supports_empty_result(spark, warehouse, condition, cluster_by):
    table = warehouse.table(replace(NUMBERS, cluster_by=cluster_by))
    assert (
        collect_tuples(table.replace(spark.range(9).where(condition)))
        == collect_tuples(spark.table(table.catalog_name))
        == []
    )


def test_reading_unbuilt_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="numbers"):
        warehouse.table(NUMBERS).read()


def test_table_is_readable_after_catalog_database_is_dropped(spark, warehouse):
    warehouse.table(NUMBERS).replace(spark.range(1))
    spark.sql(f"DROP DATABASE {warehouse.namespace} CASCADE")
    assert collect_tuples(
        Warehouse(spark, warehouse.root, warehouse.namespace).table(NUMBERS).read()
    ) == [(0,)]


def test_clustering_writes_sorted_ranges_and_splits_hot_key_across_files(
    spark, warehouse
):
    skewed_df = spark.range(4_000).selectExpr(
        "if(id % 2 = 0, 50, id * 37 % 101) AS key", "-id AS id"
    )
    stored_df = warehouse.table(
        replace(NUMBERS, cluster_by=("key",), spread_by="id", files=8)
    ).replace(skewed_df)
    keys_per_file = sorted(
        pq.ParquetFile(urlparse(uri).path).read()["key"].to_pylist()
        for uri in stored_df.inputFiles()
    )
    assert len(keys_per_file) == 8
    assert all(keys == sorted(keys) and len(keys) < 800 for keys in keys_per_file)
    assert all(lower[-1] <= higher[0] for lower, higher in pairwise(keys_per_file))


def test_downstream_version_is_reused_until_either_table_is_rebuilt(spark, warehouse):
    source = warehouse.table(NUMBERS)
    downstream = warehouse.table(TableSpec("follower"))
    source.replace(spark.range(1))
    assert [
        downstream.version_from(source.current().label).number for _ in range(2)
    ] == [1, 1]
    source.replace(spark.range(1))
    assert downstream.version_from(source.current().label).number == 2
    downstream.replace(spark.range(1))
    assert downstream.version_from(source.current().label).number == 4


def test_append_supports_schema_evolution_and_ignores_replayed_batch(spark, warehouse):
    version = warehouse.table(NUMBERS).next_version()
    version.append(spark.range(1), batch=1)
    for _ in range(2):
        version.append(spark.range(1, 2).withColumn("label", lit("x")), batch=2)
    version.publish()
    assert (
        collect_tuples(version.read())
        == collect_tuples(spark.table(version.table.catalog_name))
        == [(0, None), (1, "x")]
    )


def test_merge_rewrites_only_affected_partitions_and_can_empty_a_partition(
    spark, warehouse
):
    def merge(batch_id, *rows):
        def sum_by_day(df):
            return (
                df.groupBy("day")
                .agg(F.sum("amount").alias("amount"))
                .where("amount != 0")
            )

        version.merge(
            make_df(spark, "day date, amount bigint", *rows), batch_id, sum_by_day
        )

    version = warehouse.table(DAILY).next_version()
    version.append(
        make_df(spark, "day date, amount bigint", (MARCH, 1), (APRIL, 2)), batch=0
    )
    files_before = set(version.read().inputFiles())
    merge(1, (APRIL, 5))
    merge(1, (APRIL, 5))
    assert collect_tuples(version.read()) == [(MARCH, 1), (APRIL, 7)]
    assert len(files_before & set(version.read().inputFiles())) == 1
    merge(2, (MARCH, -1))
    version.publish()
    assert (
        collect_tuples(version.read())
        == collect_tuples(spark.table(version.table.catalog_name))
        == [(APRIL, 7)]
    )


def test_catalog_reflects_refresh_with_unchanged_schema(spark, warehouse):
    table = warehouse.table(NUMBERS)
    for number in range(2):
        table.replace(spark.range(number, number + 1))
        assert collect_tuples(spark.table(table.catalog_name)) == [(number,)]


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    table = warehouse.table(NUMBERS)
    spark.range(7, 8).write.saveAsTable(table.catalog_name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(spark.range(1))
    assert collect_tuples(spark.table(table.catalog_name)) == [(7,)]


def test_tables_are_compressed_with_zstd(spark, warehouse):
    files = [
        urlparse(uri).path
        for uri in warehouse.table(NUMBERS).replace(spark.range(3)).inputFiles()
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}

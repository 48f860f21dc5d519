"""Shared Spark helpers for the corpus operators: document keys, intermediate tables and a skew-aware join."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from nightaudit.operators.joins import fits_broadcast
from nightaudit.session import scratch_folder, setting

MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["id", "text_hash"]

MAX_HOT_GROUPS = 10_000
ROWS_PER_SALT = 500
MAX_SALTS = 4096


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. They are never null, sort by id, and distinguish texts that share an id."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the input in a ``row`` struct, avoiding name collisions with internal columns."""
    return docs.select(*document_key(), struct("*").alias("row"))


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared scratch folder. The files are retained so the returned DataFrame stays readable."""
    return _write(rows, scratch_folder(rows.sparkSession, "result"))


class Workspace:
    """A temporary folder for an operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = scratch_folder(spark, "work")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __enter__(self) -> Workspace:
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows in the workspace and truncate their lineage."""
        return _write(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # The upstream shuffle files are no longer needed once the table is written.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    *,
    size: str,
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized table with one row per ``key``, whose ``size`` column holds that key's row count.

    ``groups`` is broadcast if it fits the broadcast threshold. Otherwise the rows of the ``MAX_HOT_GROUPS`` largest
    groups are salted by a hash of ``spread_by``, with a salt count proportional to group size, and only those entries
    of ``groups`` are replicated. No other group can hold more than ``1 / MAX_HOT_GROUPS`` of the rows.
    """
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), key, how)
    hot_salt_count = least(ceil(col(size) / ROWS_PER_SALT), lit(MAX_SALTS)).alias(
        "_salts"
    )
    largest_groups = (
        groups.where(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), key)
        .limit(MAX_HOT_GROUPS)
    )
    hot_keys = broadcast(largest_groups.select(key, hot_salt_count))
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )

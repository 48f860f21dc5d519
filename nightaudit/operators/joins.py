"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from nightaudit.operators.layout import estimated_bytes
from nightaudit.operators.sieve import prefilter_for_join

MAX_HOT_KEYS = 1_000
NUM_SALTS = 256
HASHED_BYTES_PER_TASK = 2 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def should_use_hash_join(dimension: DataFrame) -> bool:
    """Return whether a dimension is too large to broadcast but small enough per partition for a shuffle hash join.

    A shuffle hash join avoids sorting the facts, but its hash table cannot spill to disk, hence the size limit.
    """
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        not fits_broadcast(dimension)
        and estimated_bytes(dimension) <= num_partitions * HASHED_BYTES_PER_TASK
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    """Left-join potentially skewed facts to a dimension that has one row per key.

    A small enough dimension is broadcast to avoid shuffling the facts. Otherwise up to ``MAX_HOT_KEYS`` of the most
    frequent keys are salted into ``NUM_SALTS`` buckets, and only their dimension rows are replicated. The salt is a
    hash of ``spread_by``, so it is deterministic across task retries. Both join inputs come directly from a shuffle,
    which lets adaptive query execution split any remaining skewed partitions.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), "left")
    # Cast keys to string so that they hash the same on both sides even if their types differ in width.
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    hot_keys = (
        facts.groupBy(expr(key_hash))
        .count()
        .where(col("count") > NUM_SALTS)
        .orderBy(desc("count"))
    )
    hot_hashes_sql = ", ".join(
        f"{hash_value}L" for hash_value, _ in hot_keys.take(MAX_HOT_KEYS)
    )
    num_buckets = expr(
        f"if({key_hash} IN ({hot_hashes_sql or 'NULL'}), {NUM_SALTS}, 1)"
    )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    if should_use_hash_join(dimension):
        salted_dimension = salted_dimension.hint("shuffle_hash")
    return salted_facts.join(salted_dimension, [*keys, "_salt"], "left").drop("_salt")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``. Key comparison is null-safe."""
    return _filter_by_keys(
        prefilter_for_join(left, right, keys), right, keys, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``. Key comparison is null-safe."""
    return _filter_by_keys(left, right, keys, "left_anti")


def join_as_of_day(
    facts: DataFrame, versions: DataFrame, key: str, date_col: str, sequence_col: str
) -> DataFrame:
    """As-of join each daily fact to the version with the highest ``sequence_col`` on or before its date.

    Both inputs must have the ``key`` and ``date_col`` columns. A version with a null date applies to all dates, a null
    sequence sorts lowest, and unmatched facts get nulls. Versions are first deduplicated by key and date, so with one
    fact per key and date, each window partition is bounded by the date range regardless of the number of versions.
    """
    value_cols = [
        sequence_col,
        *(
            name
            for name in versions.columns
            if name not in (key, date_col, sequence_col)
        ),
    ]
    daily_versions = versions.groupBy(key, date_col).agg(
        F.max(struct(*value_cols)).alias("_version")
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        daily_versions, allowMissingColumns=True
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn("_version", F.max("_version").over(window)).where(
        "_is_fact"
    )
    return matched.select(*facts.columns, "_version.*")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{key} AS _known_{key}" for key in keys))
    return left.join(
        right_keys, expr(" AND ".join(f"{key} <=> _known_{key}" for key in keys)), how
    )

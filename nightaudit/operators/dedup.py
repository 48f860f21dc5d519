"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last

from nightaudit.operators.sequences import top_rows_per_group
from nightaudit.operators.sieve import should_prefilter, split_by_duplicate_keys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order. Key comparison is null-safe.

    Each map task keeps one row per key before the shuffle, so hot keys do not cause skew. Unlike aggregating a struct
    of the whole row, this lets Spark prune columns that are unused downstream.
    """
    return top_rows_per_group(df, keys, order_by, 1, "_place").drop("_place")


def first_stored_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like ``first_per_key``, for input that is cheap to rescan. If large, only candidate duplicates are sorted."""
    if not should_prefilter(df):
        return first_per_key(df, keys, order_by)
    candidate_duplicates, unique_rows = split_by_duplicate_keys(df, keys)
    return first_per_key(candidate_duplicates, keys, order_by).unionByName(unique_rows)


def greatest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the greatest row for each key, comparing columns from left to right with nulls lowest.

    Intended for sources without a version column: the choice is arbitrary but deterministic. For large sources, only
    candidate duplicates are sorted and shuffled.
    """
    order_by = [
        desc_nulls_last(name) for name in df.columns if name not in keys
    ] or keys
    return first_stored_per_key(df, keys, order_by)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (``copies``) and distinct row count (``versions``)."""
    version_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = version_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"), count("*").alias("versions")
    )
    return key_counts.where("copies > 1")

"""Bloom filter prefiltering: isolate the few rows of a large table that need a shuffle, so the rest can skip it.

The target keys are hashed into a Bloom filter, stored as a table of bounded size so that it can be broadcast. It has no
false negatives, but false positives increase as it fills up, so an exact check must follow. All rows with the same key,
including null, land on the same side of the split. The input is scanned once per side, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from nightaudit.operators.layout import estimated_bytes

# At most 8 MB as a table. The false positive rate is under 1% with a million keys and about 20% with ten million.
FILTER_WORDS = 1 << 19
SIFT_FROM_BYTES = 16 * FILTER_WORDS
# Approximate on-disk bytes per key-counting task. The task count is capped because unknown sizes get a huge estimate.
COUNTED_BYTES_PER_TASK = 8 << 20
MAX_COUNTING_TASKS = 2_000
# Hot keys are estimated from a sample. The estimate affects only which tasks count a key, never correctness.
MAX_FREQUENT_KEYS = 1_000
SAMPLED_SHARE = 1e-4


class PrefilterResult(NamedTuple):
    """Candidate rows that may match a target key (``suspects``) and rows that definitely do not (``others``)."""

    suspects: DataFrame
    others: DataFrame


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the input exceeds the maximum Bloom filter size."""
    return (
        rows.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
        and estimated_bytes(rows) > SIFT_FROM_BYTES
    )


def split_by_known_keys(
    rows: DataFrame, known_keys: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split rows by whether their key may be in ``known_keys``."""
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    return _split_by_hash_filter(
        rows, keys, known_keys.select(_hash(cast_keys).alias("_hash"))
    )


def split_by_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> PrefilterResult:
    """Split rows by whether their key may be duplicated. Only key hashes are shuffled.

    Hashes are much larger in memory than in shuffle files, so adaptive execution would give one task millions of them.
    The partition count is derived from the input size instead, and hot keys are salted across partitions.
    """
    hashes = rows.select(_hash(keys).alias("_hash"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    sampled_duplicates = (
        hashes.sample(SAMPLED_SHARE, seed=0).groupBy("_hash").count().where("count > 1")
    )
    hot_keys = broadcast(
        sampled_duplicates.orderBy(desc("count")).limit(MAX_FREQUENT_KEYS)
    )
    salt = when(isnotnull("count"), spark_partition_id()).alias("_salt")
    salted = hashes.join(hot_keys, "_hash", "left").select("_hash", salt)
    num_partitions = max(
        cores, min(estimated_bytes(rows) // COUNTED_BYTES_PER_TASK, MAX_COUNTING_TASKS)
    )
    hash_counts = (
        salted.repartition(num_partitions, "_hash", "_salt")
        .groupBy("_hash", "_salt")
        .count()
    )
    return _split_by_hash_filter(
        rows, keys, hash_counts.where("count > 1 OR _salt IS NOT NULL")
    )


def prefilter_for_join(
    rows: DataFrame, known_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most non-matching rows before a join with ``known_keys``, if the input is large enough to benefit."""
    return (
        split_by_known_keys(rows, known_keys, keys).suspects
        if should_prefilter(rows)
        else rows
    )


def _split_by_hash_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> PrefilterResult:
    word_index, mask = _place(col("_hash"))
    bloom_filter = broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _place(_hash(keys))
    might_contain = (word_index == col("_word")) & mask.bitwiseAND(
        col("_bits")
    ).eqNullSafe(mask)
    return PrefilterResult(
        *(
            rows.join(bloom_filter, might_contain, how)
            for how in ("left_semi", "left_anti")
        )
    )


def _hash(keys: Sequence[Column | str]) -> Column:
    """Hash the keys to 40 bits, which keeps collisions rare and shuffles less data than 64 bits."""
    return shiftrightunsigned(xxhash64(*keys), 24)


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and a mask of the two bits it sets in that word."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return shiftright(key_hash, 12).bitwiseAND(FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    )

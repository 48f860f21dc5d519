"""Ranking, lead and gap detection over ordered rows, without sending unbounded data to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    datediff,
    expr,
    get,
    lag,
    lead,
    lit,
    struct,
)

from nightaudit.functions.dates import Period
from nightaudit.operators.layout import partition_into_blocks


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def top_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1. Nulls in a key compare as equal.

    Spark turns the row number filter into a window group limit that every input task applies before the shuffle, so
    even a heavily skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_n = df.withColumn(output_col, row_number).where(f"{output_col} <= {n}")
    return top_n.withColumn(output_col, expr(f"bigint({output_col})"))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number: the row number within a block plus the row counts of all preceding blocks."""
    blocks = partition_into_blocks(df, order_by)
    # Safe to collect: there is at most one block per shuffle partition, regardless of data size.
    sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = lit(
        list(
            accumulate(
                (sizes.get(block, 0) for block in range(max(sizes, default=0))),
                initial=0,
            )
        )
    )
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy("_block").orderBy(*order_by))
        .cast("bigint")
    )
    return blocks.select(
        (get(offsets, "_block") + local_row_number).alias(output_col), *df.columns
    )


def with_lead(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next ``value_col`` per key, ordered by ``order_col``. Like ``lead``, but safe for skewed keys.

    A large key spans several blocks. ``lead`` runs within each block, and a block's last row takes the first value
    of the key's next block.
    """
    blocks = partition_into_blocks(df, [key, order_col])
    entry = struct(order_col, value_col)
    block_heads = blocks.groupBy(key, "_block").agg(F.min(entry).alias("_head"))
    next_block_heads = block_heads.withColumn(
        "_head", lead("_head").over(Window.partitionBy(key).orderBy("_block"))
    )
    next_entry = coalesce(
        lead(entry).over(Window.partitionBy(key, "_block").orderBy(order_col)), "_head"
    )
    return blocks.join(next_block_heads, [key, "_block"]).select(
        *df.columns, next_entry[value_col].alias(output_col)
    )


def missing_days(
    expected_keys: DataFrame,
    observed: DataFrame,
    key: str,
    date_col: str,
    period: Period,
) -> DataFrame:
    """Return the ranges of consecutive days in a period on which an expected key has no rows.

    Each key gets a sentinel row on the day after the period, so every gap ends just before a row and no date spine
    is needed.
    """
    observed_days = (
        observed.where(period.contains(date_col))
        .select(key, date_col)
        .distinct()
        .join(expected_keys, key, "left_semi")
    )
    sentinels = expected_keys.select(
        key, lit(period.last + timedelta(1)).alias(date_col)
    )
    previous_date = lag(date_col).over(Window.partitionBy(key).orderBy(date_col))
    gaps = observed_days.unionByName(sentinels).select(
        key,
        coalesce(date_add(previous_date, 1), lit(period.first)).alias("gap_start"),
        date_sub(date_col, 1).alias("gap_end"),
    )
    gap_length = datediff("gap_end", "gap_start").cast("bigint") + 1
    return gaps.withColumn("missing_days", gap_length).where("missing_days > 0")

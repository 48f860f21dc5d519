"""Corpus source mixing: upsample and downsample whole documents to reach target weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from nightaudit.llm.tables import join_groups, materialize_result
from nightaudit.llm.texts import WORD
from nightaudit.operators.sequences import with_row_number

DRAW_BITS = 53

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. Null and unlisted sources get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, "source"), lit(default_weight)),
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "position")
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("position")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its number of ``copies``.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped at
    ``max_rate`` times the source size and the excess is redistributed; any budget beyond all caps goes unused. With a
    sampling rate of target / source_size, a document gets floor(rate) copies, plus one if a hash of the seed, its id and
    its text falls below the rate's fractional part. Sampling is therefore deterministic across reruns and task retries.
    Duplicate rows get the same result and each count towards the totals.

    A null ``source`` is treated as a separate source, and a null text has zero words. A source with no words or zero
    weight gets a target of zero and no copies. Existing columns with the same names as the added ones are overwritten.
    """
    sized_docs = docs.select(
        struct("*").alias("row"),
        struct(col("source").cast("string").alias("source")).alias("group"),
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size"),
        _uniform(lit(seed), col("doc_id"), col("text")).alias("draw"),
    )
    totals = materialize_result(
        sized_docs.groupBy("group").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
    )
    sources = weigh(totals.withColumn("source", col("group.source")))
    targets = materialize_result(
        _with_targets(materialize_result(sources), budget, max_rate)
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    docs_with_targets = join_groups(
        sized_docs, targets, "group", size="documents", spread_by=["draw"]
    )
    return docs_with_targets.select(
        row.withField("copies", copies).alias("row")
    ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``plan_mix`` repeated ``copies`` times, numbered from 1 in ``copy``."""
    return repeat_rows(plan_mix(docs, weigh, budget, max_rate, seed))


def repeat_rows(plan: DataFrame, keep_untaken: bool = False) -> DataFrame:
    """Emit each row ``copies`` times, numbered from 1 in ``copy``.

    For reporting, ``keep_untaken`` retains rows with zero copies, with a null ``copy``.
    """
    explode = explode_outer if keep_untaken else F.explode
    return plan.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )


def _uniform(*seeds: Column) -> Column:
    return shiftrightunsigned(xxhash64(*seeds), 64 - DRAW_BITS) / float(1 << DRAW_BITS)


def _with_targets(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources hit their cap.

    Each iteration runs one aggregation.
    """
    weight = col("weight")
    size = col("source_size")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= size * max_rate
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * scale, size * float(max_rate))
            )
        scale = max(
            scale, (budget * total_size - max_rate * capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped

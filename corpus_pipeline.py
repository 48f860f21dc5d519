"""Build a training corpus: quality filtering, line and document deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from nightaudit.llm.decontamination import drop_contaminated
from nightaudit.llm.line_dedup import dedup_lines
from nightaudit.llm.mixing import mix_sources
from nightaudit.llm.near_duplicates import drop_near_duplicates
from nightaudit.llm.quality_classifier import drop_low_quality, train_quality_scorer
from nightaudit.llm.queries import MIX_SETTINGS, read_table
from nightaudit.llm.tables import Workspace, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality scorer on the documents and drop the low-quality ones."""
    return drop_low_quality(docs, train_quality_scorer(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for modified documents.

    Documents that become blank are dropped. Unmodified documents are kept, even if their text is null or empty.
    """
    metadata = struct("*").withField("text", lit("")).alias("others")
    deduped_df = dedup_lines(docs.select("doc_id", "text", metadata))
    is_changed = col("n_lines_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("others.n_chars"))
    row = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.where(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, plus all documents with null text."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``copy`` indexes the copies of a document."""
    mixed_df = mix_sources(
        docs.select("doc_id", "text", "source", struct("*").alias("original")),
        **MIX_SETTINGS,
    )
    return mixed_df.select(
        col("original").withField("copy", col("copy")).alias("row")
    ).select("row.*")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))

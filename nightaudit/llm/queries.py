"""Queries that run each corpus operator with production settings, given a SparkSession and a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    crc32,
    length,
    sha2,
)

from nightaudit.llm import warc
from nightaudit.llm.decontamination import contamination_report
from nightaudit.llm.host_rules import evaluate_host_rules
from nightaudit.llm.language_id import identify_languages, learn_profiles
from nightaudit.llm.lattice import Vocabulary
from nightaudit.llm.line_dedup import dedup_lines
from nightaudit.llm.lm_scoring import score_documents
from nightaudit.llm.mixing import cyclic_weights, plan_mix, repeat_rows
from nightaudit.llm.near_duplicates import near_duplicate_classes
from nightaudit.llm.quality_classifier import classify_quality, train_quality_scorer
from nightaudit.llm.repeated_spans import remove_repeated_spans
from nightaudit.session import scratch_folder

MIX_SETTINGS = {"weigh": cyclic_weights([5, 2, 1]), "budget": 1.5, "max_rate": 2.0}
CAPTURE_TIME = "2024-06-07T00:00:00Z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int, held_out_fold: int = 2) -> Column:
    """Return whether ``doc_id``, hashed into ``folds`` folds, is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(held_out_fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with each source upsampled at most 2x."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_SETTINGS)
    columns = ["doc_id", "size", "source_size", "target"]
    copy_counts = (
        repeat_rows(plan, keep_untaken=True)
        .groupBy(*columns, "source")
        .agg(count("copy").alias("copies"))
    )
    return copy_counts.select(
        *columns, (col("copies") * col("size")).alias("taken"), "source", "copies"
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and filter result. Documents have no URL, so ``source`` is used as the host."""
    results = evaluate_host_rules(
        read_table(spark, data_dir, "documents"), col("source")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    host_columns = ["host", "host_failure_rate", "host_rejected"]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules, *host_columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, then read them back and report each record."""
    splits = warc.write_warc(
        read_table(spark, data_dir, "pages"),
        scratch_folder(spark, "warc"),
        CAPTURE_TIME,
    )
    records = warc.resolve_records(warc.read_chunks(splits))
    refers_to = col("refers_to_page").alias("refers_to")
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "record_id",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4)
    predictions = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a subword model adapted to 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=7)
    scores = score_documents(
        docs, Vocabulary.from_sentencepiece(vocabulary_path), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and filter result from a weakly supervised model trained on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, train_quality_scorer(docs))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and summarize the matching items."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        array_size("near_items").cast("long").alias("n_near_items"),
    )

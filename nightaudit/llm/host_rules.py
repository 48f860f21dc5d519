"""Host-level quality filtering: reject all pages from a host with a high failure rate, including those that pass."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
    when,
)

from nightaudit.llm.tables import join_groups, materialize_result
from nightaudit.llm.texts import (
    Columns,
    dense_ids,
    id_and_text,
    map_slices,
    sum_per_text,
    utf8,
    words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Failure conditions over the signals. Base rules drop the document; all rules count toward its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}

# Bounds on the prior's effective sample size, in documents. The prior is weak when hosts are all good or all bad,
# and strong when their failure rates differ only by sampling noise.
LEAST_PRIOR_DOCUMENTS = 2.0
MOST_PRIOR_DOCUMENTS = 1000.0


def url_host(url: Column | str) -> Column:
    """Return the lowercased URL host without a leading ``www.``, or null if the URL has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_host_rules(
    docs: DataFrame,
    host: Column,
    max_failure_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Return the signals, ``failed_rules``, ``base_failed``, host verdict and ``kept`` flag for each input row.

    A host is rejected if its smoothed failure rate exceeds ``max_failure_rate``. A document is kept if it passes the
    base rules and its host is not rejected. Null text has zero words, so it is too short. Documents with a null host
    have no host verdict and are filtered by the base rules alone. Duplicate rows are counted separately.
    """
    signals = materialize_result(text_signals(docs, host))
    rule_failures = [
        when(expr(condition), lit(name))
        for name, condition in {**base_rules, **host_rules}.items()
    ]
    evaluated_docs = signals.withColumns(
        {
            "failed_rules": array_compact(array(*rule_failures)),
            "base_failed": expr(
                " OR ".join(f"({condition})" for condition in base_rules.values())
                or "false"
            ),
        }
    )
    verdicts = materialize_result(host_verdicts(evaluated_docs, max_failure_rate))
    docs_with_host = join_groups(
        evaluated_docs,
        verdicts,
        "host",
        size="host_documents",
        spread_by=["doc_id", "word_chars"],
    )
    all_docs = docs_with_host.unionByName(
        evaluated_docs.where(isnull("host")), allowMissingColumns=True
    )
    return all_docs.withColumn(
        "kept", ~col("base_failed") & ~coalesce("host_rejected", lit(False))
    )


def host_verdicts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's document count, failure count, posterior mean failure rate and rejection flag."""
    by_host = evaluated_docs.where(isnotnull("host")).groupBy("host")
    failure_count = count_if(array_size("failed_rules") > 0).alias("host_failures")
    host_stats = materialize_result(
        by_host.agg(count("*").alias("host_documents"), failure_count)
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("host_failures") + alpha) / (
        col("host_documents") + alpha + beta
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > max_failure_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta of the prior on host failure rates, using the beta-binomial method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. The variance of the observed rates is
    corrected for sampling noise.
    """
    failure_rate = col("host_failures") / col("host_documents")
    inverse_count = 1 / col("host_documents")
    mean, variance, sampling_noise = host_stats.agg(
        avg(failure_rate), var_samp(failure_rate), avg(inverse_count)
    ).first()
    prior_strength = MOST_PRIOR_DOCUMENTS
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            prior_strength = min(
                max(1 / correlation - 1, LEAST_PRIOR_DOCUMENTS), MOST_PRIOR_DOCUMENTS
            )
    return (mean or 0.0) * prior_strength, (1 - (mean or 0.0)) * prior_strength


def text_signals(docs: DataFrame, host: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and the quality signals used by the rules.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram
    that occurs more than once in the document.
    """
    docs_with_host = id_and_text(docs, host.cast("string").alias("host"))
    return map_slices(
        docs_with_host, _count_signals, f"doc_id long, host string, {SIGNALS}"
    )


def _count_signals(part: pa.RecordBatch) -> Columns:
    tokens, text_ids = words(part["text"])
    n_words = np.bincount(text_ids, minlength=len(part))
    text_bytes, n_bytes = utf8(part["text"])
    return {
        "doc_id": part["doc_id"],
        "host": part["host"],
        "n_words": n_words,
        "word_chars": sum_per_text(pc.utf8_length(tokens).to_numpy(), n_words),
        "n_symbols": sum_per_text(
            np.isin(np.arange(256), list(SYMBOLS))[text_bytes], n_bytes
        ),
        "n_dup_lines": _count_duplicate_lines(part["text"]),
        "n_repeat_words": sum_per_text(
            _in_repeated_window(dense_ids(tokens), text_ids), n_words
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = dense_ids(lines.flatten().filter(has_word))
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    _, first_indices = np.unique(text_ids * len(line_ids) + line_ids, return_index=True)
    return np.bincount(np.delete(text_ids, first_indices), minlength=len(texts))


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Window IDs are re-encoded after each word to stay small and collision-free."""
    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WINDOW] == text_ids[REPEAT_WINDOW - 1 :]
    )
    window_ids = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = dense_ids(window_ids * len(word_ids) + word_ids[starts + offset])
    is_repeated = np.zeros(len(word_ids), dtype=bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated

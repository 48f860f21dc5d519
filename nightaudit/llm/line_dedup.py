"""Exact and near-duplicate line removal across a corpus, using MinHash over character shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    ltrim,
    sequence,
    struct,
    transform,
    when,
)

from nightaudit.llm.arrays import segment_ids, find_runs, mix64, shingles, split
from nightaudit.llm.similarity import ITEM_KEY, cluster_similar_items
from nightaudit.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    materialize_result,
    keyed_rows,
)
from nightaudit.llm.texts import code_points

WHITESPACE_CHARS = " \t\x0b\x0c\r"
EMPTY_BIN = ~np.uint64(0)


@dataclass(frozen=True)
class CharacterShingles:
    """Jaccard similarity over shingles of ``width`` consecutive characters.

    Shingles are longer than an average word, so long unrelated lines in the same language have little overlap. The
    default LSH bands give 99.96% recall for pairs at the threshold, and 99.999% at a similarity of 0.85.
    """

    width: int = 8
    threshold: float = 0.8
    bands: int = 20
    band_rows: int = 5

    def items(self, text: Column) -> Column:
        """Split a document into lines."""
        return F.split(text, "\n")

    def is_compared(self, item: Column) -> Column:
        """Return whether a line is non-blank and should be compared."""
        return ltrim(item, lit(WHITESPACE_CHARS)) != ""

    def elements(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each line."""
        hashes, counts = self._shingles(texts)
        for line_hashes in split(hashes, counts):
            line_hashes.sort()
        unique_indices, _ = find_runs(line_ids := segment_ids(counts), hashes)
        return split(hashes[unique_indices], np.bincount(line_ids[unique_indices]))

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures: hash each shingle into one bin and keep the minimum per bin.

        Empty bins are densified by copying the first non-empty bin in a per-bin random order (Shrivastava, 2017). This
        keeps the probability that two lines collide in a bin equal to their similarity.
        """
        num_bins = self.bands * self.band_rows
        hashes, counts = self._shingles(texts)
        flat_indices = np.repeat(np.arange(len(texts)) * num_bins, counts)
        flat_indices += hashes.astype(np.uint16).astype(np.uint32) * np.uint32(
            num_bins
        ) >> np.uint32(16)
        min_hashes = np.full(len(texts) * num_bins, EMPTY_BIN)
        np.minimum.at(min_hashes, flat_indices, hashes)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == EMPTY_BIN)
        bin_ids = empty_indices % num_bins
        for probe_bins in np.argsort(
            mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
                num_bins, num_bins
            )
        ).T:
            if not len(empty_indices):
                break
            densified[empty_indices] = copied = min_hashes[
                empty_indices - bin_ids + probe_bins[bin_ids]
            ]
            still_empty = np.flatnonzero(copied == EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return densified.reshape(len(texts), num_bins)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points, lengths = code_points(texts)
        return shingles(points + np.uint64(1), lengths, self.width)


def dedup_lines(
    docs: DataFrame, scheme: CharacterShingles = CharacterShingles()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_lines_removed``.

    Text is split on line feeds. In each cluster of lines connected by verified matches, the first by ``doc_id`` and
    position is kept, including within a single document. Blank lines are always kept, and a line shorter than a shingle
    only matches exact duplicates. A null text stays null and has zero lines. Duplicate rows are treated as one document
    and get the same result. Existing columns with the same names as the two counts are overwritten.
    """
    with Workspace(docs.sparkSession) as workspace:
        duplicates = cluster_similar_items(workspace, docs, scheme).where(
            struct(*ITEM_KEY) != col("first")
        )
        removals = materialize_result(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                collect_set("position").alias("removed")
            )
        )

    rows = (
        keyed_rows(docs)
        .join(removals, DOCUMENT_KEY, "left")
        .withColumn("lines", scheme.items(col("row.text")))
    )
    # Binding the lines to a lambda argument splits the text only once, even if a caller's filter inlines this expression.
    deduped_text = transform(array("lines"), _join_remaining_lines)[0]
    row = (
        col("row")
        .withField(
            "text", when(isnull("removed"), col("row.text")).otherwise(deduped_text)
        )
        .withField("n_lines", coalesce(array_size("lines"), lit(0)).cast("long"))
        .withField(
            "n_lines_removed", coalesce(array_size("removed"), lit(0)).cast("long")
        )
    )
    return rows.select(row.alias("row")).select("row.*")


def _join_remaining_lines(lines: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed"
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )

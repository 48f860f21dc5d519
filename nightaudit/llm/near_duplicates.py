"""Near-duplicate document detection using DartMinHash (Christiani, 2020) over count-weighted word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct

from nightaudit.llm.arrays import (
    GOLDEN_GAMMA,
    segment_ids,
    ranges,
    find_runs,
    mix64,
    shingles,
    split,
)
from nightaudit.llm.similarity import ITEM_KEY, cluster_similar_items
from nightaudit.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    document_key,
    materialize_result,
    keyed_rows,
)
from nightaudit.llm.texts import hash_strings, words

# Inverse CDF lookup table for Poisson(1), mapping 16 random bits to a dart count.
POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
FRACTION_BITS = np.uint64(44)
NO_DART = ~np.uint64(0)


def dart_signatures(
    regions: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute the DartMinHash signature of each weighted set: the minimum dart rank in each of ``num_hashes`` bins.

    An element of weight w covers w unit-width regions. ``regions`` holds their hashes, and ``weights`` holds the number
    of regions per set. Each region is divided along the rank axis into unit cells, and a cell's hash determines its
    Poisson-distributed dart count and each dart's rank and bin. Two sets collide in a bin if and only if the
    lowest-ranked dart of their union hits both, which has probability equal to their weighted Jaccard similarity.

    Each set is searched to a depth that yields an expected k (ln k + 2) darts for k bins, and deeper only while a bin
    is still empty. The cost is therefore the set's weight plus k ln k, rather than their product.
    """
    min_ranks = np.full((len(weights), num_hashes), NO_DART)
    starts = np.cumsum(weights) - weights
    depth = np.ceil(num_hashes * (math.log(num_hashes) + 2) / weights).astype(np.int64)
    pending, iteration = np.arange(len(weights)), 0
    while len(pending):
        set_ids = np.repeat(pending, depth[pending])
        levels = np.repeat(
            ranges(iteration * depth[pending], depth[pending]).astype(np.uint64),
            weights[set_ids],
        )
        cell_hashes = mix64(
            regions[ranges(starts[set_ids], weights[set_ids])] + levels * GOLDEN_GAMMA
        )
        dart_counts = POISSON_DART_COUNTS[cell_hashes.astype(np.uint16)].astype(
            np.int64
        )
        cell_ids = segment_ids(dart_counts)
        dart_hashes = mix64(
            cell_hashes[cell_ids] + ranges(0, dart_counts).astype(np.uint64)
        )
        ranks = levels[cell_ids] << FRACTION_BITS | dart_hashes >> (
            np.uint64(64) - FRACTION_BITS
        )
        bin_ids = dart_hashes.astype(np.uint16) % num_hashes
        np.minimum.at(
            min_ranks.ravel(),
            np.repeat(set_ids, weights[set_ids])[cell_ids] * num_hashes + bin_ids,
            ranks,
        )
        pending = pending[(min_ranks[pending] == NO_DART).any(axis=1)]
        iteration = iteration + 1
    return min_ranks


@dataclass(frozen=True)
class WordShingles:
    """Weighted Jaccard similarity over shingles of ``width`` ASCII-lowercased words.

    The default LSH bands have a false negative rate of three in a million at the threshold, and far lower above it.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5

    def items(self, text: Column) -> Column:
        """Return the whole document as a single item to compare."""
        return array(text)

    def is_compared(self, item: Column) -> Column:
        """Return whether a text is non-null and should be compared."""
        return item.isNotNull()

    def elements(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the unit region hashes of each text. A shingle that occurs n times covers its first n regions."""
        tokens, text_indices = words(pc.ascii_lower(texts))
        hashes, counts = shingles(
            hash_strings(tokens),
            np.bincount(text_indices, minlength=len(texts)),
            self.width,
        )
        for doc_hashes in split(hashes, counts):
            doc_hashes.sort()
        occurrence_indices = ranges(0, find_runs(segment_ids(counts), hashes)[1])
        return split(mix64(hashes + occurrence_indices.astype(np.uint64)), counts)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one DartMinHash signature per text."""
        regions = self.elements(texts)
        weights = np.array([len(doc_regions) for doc_regions in regions])
        return dart_signatures(
            np.concatenate(regions), weights, self.bands * self.band_rows
        )


def near_duplicate_classes(
    docs: DataFrame, scheme: WordShingles = WordShingles()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag per input row.

    A cluster is a connected component of verified matches. Its id is its smallest ``doc_id``, with null treated as the
    maximum long value, and that document is kept. Ties on the id are broken by text hash. A text shorter than the
    shingle width is a single shingle, so all texts with no words form one cluster. A null text forms a singleton
    cluster. Duplicate rows get the same result and each count towards the cluster size.
    """
    members = _class_members(docs, scheme)
    rows = docs.select("doc_id", *document_key()).join(members, DOCUMENT_KEY, "left")
    return rows.select(
        "doc_id",
        coalesce("class_id", "id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("kept", lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: WordShingles = WordShingles()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_classes``, with all columns. Identical rows are also deduplicated."""
    duplicates = _class_members(docs, scheme).where(~col("kept"))
    return (
        keyed_rows(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(duplicates, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _class_members(docs: DataFrame, scheme: WordShingles) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        members = cluster_similar_items(workspace, docs, scheme)
        is_first = (struct(*ITEM_KEY) == col("first")).alias("kept")
        return materialize_result(
            members.select(
                *DOCUMENT_KEY, col("first.id").alias("class_id"), "class_size", is_first
            ).distinct()
        )

"""Cluster similar texts using MinHash LSH banding, exact verification and union-find.

A cluster is a connected component of the graph that links texts that share a band and pass exact Jaccard verification.
Buckets are never capped or expanded into all pairs:

1. Identical texts are deduplicated into one node before any comparison.
2. Each bucket member is verified against the bucket's leader. This resolves nearly all buckets in linear time.
3. Buckets whose other members still span several components are compared in tiles of bounded size, which emit only a
   spanning forest. A bucket's largest component is never compared with itself, and oversized buckets are first pruned
   of members whose overlap with any other component is provably too small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from nightaudit.llm.arrays import GOLDEN_GAMMA, segment_ids, find_runs, mix64
from nightaudit.llm.postings import count_shared_keys, find_shared_keys
from nightaudit.llm.tables import DOCUMENT_KEY, Workspace, document_key, join_groups
from nightaudit.llm.texts import Columns, map_slices, slice_batches
from nightaudit.llm.union_find import LINK_SCHEMA, connected_components, union_links

ITEM_KEY = [*DOCUMENT_KEY, "position"]

# A tile compares two blocks. Each member counts as at least MIN_MEMBER_BYTES, which also bounds the members per block.
BLOCK_BYTES = 1 << 19
MIN_MEMBER_BYTES = 1 << 10
FEW_BLOCKS = 4
MATRIX_COLUMNS = 2048


class SimilarityScheme(Protocol):
    """Defines which parts of a document are compared and how their signatures are computed."""

    threshold: float
    bands: int

    def items(self, text: Column) -> Column:
        """Split a document into an array of text items."""

    def is_compared(self, item: Column) -> Column:
        """Return whether an item is eligible for comparison. Null items never are."""

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of unsigned MinHash values per text. The row length must be a multiple of ``bands``."""

    def elements(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit elements, whose Jaccard similarity the signatures estimate."""


def cluster_similar_items(
    work: Workspace, docs: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return items in non-singleton clusters: their ``ITEM_KEY``, the cluster's ``first`` item key and ``class_size``.

    Texts are treated as identical if two 64-bit hashes match. The result reads from ``work``.
    """
    keyed_docs = docs.select(*document_key(), "text")
    items = keyed_docs.select(
        *DOCUMENT_KEY, posexplode(scheme.items(col("text"))).alias("position", "text")
    )
    hash_columns = {"node": xxhash64("text"), "check": xxhash64(lit(1), "text")}
    hashed_items = items.where(scheme.is_compared(col("text"))).withColumns(
        hash_columns
    )
    occurrences = work.store(hashed_items.drop("text"))
    buckets = _build_lsh_buckets(
        work, hashed_items.select("node", "text"), occurrences.count(), scheme
    )
    pairs = work.store(buckets.select("node", "leader").distinct())
    nodes = work.store(_nodes(occurrences, pairs))
    texts = work.store(_fetch_node_texts(nodes.where("pairs > 0"), keyed_docs, scheme))

    forest = connected_components(
        work, work.store(_verify_candidate_pairs(pairs, texts, scheme))
    )
    weights = texts.select(
        "node", greatest(octet_length("text"), lit(MIN_MEMBER_BYTES)).alias("weight")
    )
    members = (
        buckets.select("key", "node")
        .join(_with_component(weights, forest), "node")
        .distinct()
    )
    member_links = _find_member_links(work, work.store(members), texts, scheme)
    if member_links is not None and not member_links.isEmpty():
        forest = connected_components(work, forest.unionByName(member_links))

    labelled_nodes = work.store(_with_component(nodes, forest))
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("place").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters = work.store(component_stats.where("class_size > 1"))
    assignments = join_groups(
        labelled_nodes, clusters, "component", size="class_size", spread_by=["node"]
    )
    assignments = work.store(
        assignments.select(
            "node", col("check").alias("node_check"), "copies", "first", "class_size"
        )
    )
    clustered_items = join_groups(
        occurrences, assignments, "node", size="copies", spread_by=ITEM_KEY
    )
    return clustered_items.where("check = node_check").select(
        *ITEM_KEY, "first", "class_size"
    )


def _build_lsh_buckets(
    work: Workspace, texts: DataFrame, count: int, scheme: SimilarityScheme
) -> DataFrame:
    """For each band ``key`` shared by distinct texts, pair the smallest node (``leader``) with every other ``node``."""

    def build_band_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        bands = scheme.signatures(batch["text"]).reshape(len(batch), scheme.bands, -1)
        keys = np.tile(mix64(np.arange(scheme.bands, dtype=np.uint64)), (len(batch), 1))
        for row in range(bands.shape[2]):
            keys *= GOLDEN_GAMMA
            keys += bands[:, :, row]
        return mix64(keys.ravel()), np.repeat(batch["node"].to_numpy(), scheme.bands)

    shared_keys = find_shared_keys(
        work, texts, build_band_postings, count * scheme.bands
    )
    return shared_keys.where("holder != leader").withColumnRenamed("holder", "node")


def _nodes(occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one node per distinct text that has duplicates or candidate pairs, with its earliest key as ``place``."""
    earliest = F.min(struct(struct(*ITEM_KEY).alias("place"), "check")).alias(
        "earliest"
    )
    distinct_nodes = occurrences.groupBy("node").agg(
        earliest, F.count("*").alias("copies")
    )
    endpoints = pairs.select(explode(array("node", "leader")).alias("node"))
    node_stats = distinct_nodes.join(
        endpoints.groupBy("node").agg(F.count("*").alias("pairs")), "node", "left"
    )
    return node_stats.where("pairs > 0 OR copies > 1").select(
        "node", "earliest.*", "copies", "pairs"
    )


def _fetch_node_texts(
    nodes: DataFrame, docs: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Fetch each node's ``text`` from its earliest occurrence, splitting only the required documents into items."""
    lookup = nodes.select("place.*", "node", "pairs").groupBy(*DOCUMENT_KEY)
    lookup = lookup.agg(
        collect_list(struct("position", "node", "pairs")).alias("wanted")
    )
    # Explode a single-element array so the document is split once rather than once per requested item.
    items = explode(array(scheme.items(col("text")))).alias("items")
    # A shuffle hash join built on the small side avoids sorting the texts and gives the same plan at any input size.
    matched_docs = docs.join(lookup.hint("shuffle_hash"), DOCUMENT_KEY).select(
        "wanted", items
    )
    texts = matched_docs.selectExpr(
        "inline(transform(wanted, it -> struct(it.node, it.pairs, items[it.position])))"
    )
    return texts.toDF("node", "pairs", "text").dropDuplicates(["node"])


def _with_component(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    return (
        nodes.join(forest, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Verify each member-leader pair once by exact Jaccard similarity, regardless of how many bands they share."""

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        is_similar = []
        for member_set, leader_set in zip(
            scheme.elements(batch["text"]), scheme.elements(batch["leader_text"])
        ):
            overlap = len(np.intersect1d(member_set, leader_set, assume_unique=True))
            is_similar.append(
                overlap / (len(member_set) + len(leader_set) - overlap)
                >= scheme.threshold
            )
        return {
            "node": batch["node"].filter(is_similar),
            "parent": batch["leader"].filter(is_similar),
        }

    members = pairs.join(texts.drop("pairs"), "node")
    leaders = texts.toDF("leader", "pairs", "leader_text")
    return map_slices(
        join_groups(members, leaders, "leader", size="pairs", spread_by=["node"]),
        verify_pairs,
        LINK_SCHEMA,
    )


def _find_member_links(
    work: Workspace, members: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame | None:
    """Return the links between components that leader verification missed, or None if all buckets are resolved."""
    unresolved = _unresolved_bucket_members(work, members)
    if unresolved.isEmpty():
        return None
    # With few outer blocks, the tile count is only linear in the bucket size, so pruning is unnecessary.
    is_oversized = col("outer_blocks") > FEW_BLOCKS
    oversized = unresolved.where(is_oversized)
    if not oversized.isEmpty():
        candidates = _prune_by_overlap(
            work,
            oversized.select("node", "component").distinct().join(texts, "node"),
            scheme,
        )
        remaining = unresolved.where(~is_oversized).unionByName(
            oversized.join(candidates, "node", "left_semi")
        )
        unresolved = _unresolved_bucket_members(
            work, remaining.select(*members.columns)
        )
    return work.store(
        _compare_tiles(_assign_to_tiles(unresolved.join(texts, "node")), scheme)
    )


def _unresolved_bucket_members(work: Workspace, members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with each bucket's layout in ``blocks``.

    Different bands often produce the same bucket, so buckets are deduplicated by membership. If a bucket needs more
    than one block, its largest component (``main``) gets its own blocks and the first ``outer_blocks`` hold the rest.
    """
    component_stats = members.groupBy("key", "component").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("size"),
        bit_xor("node").alias("nodes"),
    )
    bucket_stats = component_stats.groupBy("key").agg(
        F.max("weight").alias("largest_weight"),
        max_by("component", "weight").alias("largest"),
        F.sum("weight").alias("total"),
        F.sum("size").alias("size"),
        bit_xor("nodes").alias("nodes"),
    )
    is_split = col("total") > BLOCK_BYTES
    main_weight = when(is_split, col("largest_weight")).otherwise(0)
    outer_blocks = ceil((col("total") - main_weight) / BLOCK_BYTES)
    layouts = (
        bucket_stats.where("total > largest_weight")
        .dropDuplicates(["nodes", "size", "total"])
        .select(
            "key",
            "size",
            when(is_split, col("largest")).alias("main"),
            outer_blocks.alias("outer_blocks"),
            (outer_blocks + ceil(main_weight / BLOCK_BYTES)).alias("blocks"),
        )
    )
    return work.store(
        join_groups(
            members, work.store(layouts), "key", size="size", spread_by=["node"]
        )
    )


def _prune_by_overlap(
    work: Workspace, nodes: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Filter out nodes whose entire component shares too few elements with other components to reach the threshold.

    This eliminates buckets of texts that share a passage but are otherwise unique.
    """

    def count_elements(batch: pa.RecordBatch) -> Columns:
        sizes = [len(elements) for elements in scheme.elements(batch["text"])]
        return {
            "node": batch["node"],
            "component": batch["component"],
            "text": batch["text"],
            "elements": sizes,
        }

    def build_element_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        component_ids = np.repeat(
            batch["component"].to_numpy(), batch["elements"].to_numpy()
        )
        return np.concatenate(scheme.elements(batch["text"])), component_ids

    with_counts = work.store(
        map_slices(
            nodes,
            count_elements,
            "node long, component long, text string, elements long",
        )
    )
    overlaps = count_shared_keys(
        with_counts,
        build_element_postings,
        with_counts.agg(F.sum("elements")).first()[0],
    )
    with_overlap = with_counts.drop("text").join(
        work.store(overlaps.toDF("component", "overlap")), "component"
    )
    return work.store(
        with_overlap.where(col("overlap") / col("elements") >= scheme.threshold).select(
            "node"
        )
    )


def _assign_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one ``tile`` for every block that its own block must be compared with."""
    outer_blocks = col("outer_blocks")
    total_blocks = col("blocks")
    node_hash = xxhash64("node")
    in_main = col("component").eqNullSafe(col("main"))
    block_id = when(
        in_main, outer_blocks + pmod(node_hash, total_blocks - outer_blocks)
    ).otherwise(pmod(node_hash, outer_blocks))
    replicated = members.withColumn(
        "other",
        explode(
            sequence(lit(0), when(in_main, outer_blocks).otherwise(total_blocks) - 1)
        ),
    )
    tile_id = xxhash64("key", least(block_id, "other"), greatest(block_id, "other"))
    return replicated.select(tile_id.alias("tile"), "component", "text")


def _compare_tiles(tile_members: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in slice_batches(batches)
            for member in zip(
                batch["tile"].to_numpy(),
                batch["component"].to_numpy(),
                scheme.elements(batch["text"]),
            )
        )
        for _, tile in groupby(members, key=itemgetter(0)):
            _, labels, sets = zip(*tile)
            labels = np.array(labels)
            left, right = (
                (jaccard_matrix(sets) >= scheme.threshold) & (labels[:, None] < labels)
            ).nonzero()
            if len(left):
                yield pa.record_batch(union_links(labels[left], labels[right]))

    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, LINK_SCHEMA)
    )


def jaccard_matrix(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying incidence matrices over the shared elements.

    Only the off-diagonal entries are meaningful.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = elements.argsort()
    _, frequencies = find_runs(elements[order])
    rows = segment_ids(sizes)[order][(frequencies > 1).repeat(frequencies)]
    columns = segment_ids(frequencies[frequencies > 1])
    intersection_sizes = np.zeros((len(sets), len(sets)))
    while len(columns):
        end = columns.searchsorted(columns[0] + MATRIX_COLUMNS)
        incidence = np.zeros((len(sets), columns[end - 1] - columns[0] + 1), np.float32)
        incidence[rows[:end], columns[:end] - columns[0]] = 1
        intersection_sizes += incidence @ incidence.T
        rows, columns = rows[end:], columns[end:]
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)

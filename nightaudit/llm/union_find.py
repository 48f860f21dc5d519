"""Connected components using union-find within each partition, with shuffles and path halving between rounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from nightaudit.llm.tables import Workspace, join_groups

LINKS_PER_TASK = 1_000_000
LINK_SCHEMA = "node long, parent long"


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Reduce materialized (``node``, ``parent``) links to star graphs whose ``parent`` is the component's smallest node.

    The smallest node has no row of its own. Each task runs union-find on about ``LINKS_PER_TASK`` links. Then, until
    only stars remain, every node is repointed to its grandparent and the links are repartitioned by node for another
    round. A task emits one link per node, so no node contributes more links to a shuffle than there are tasks, and the
    children of a large component's root are never collected into one partition.
    """
    num_partitions = links.count() // LINKS_PER_TASK + 1
    forest = work.store(
        links.repartition(num_partitions).mapInArrow(
            _union_partition_links, LINK_SCHEMA
        )
    )
    while not (unconverged := work.store(_find_unconverged_nodes(forest))).isEmpty():
        joined = join_groups(
            forest,
            unconverged,
            "parent",
            size="children",
            spread_by=["node"],
            how="left",
        )
        halved_paths = joined.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        forest = work.store(
            halved_paths.repartition(num_partitions, "node").mapInArrow(
                _union_partition_links, LINK_SCHEMA
            )
        )
    return forest


def union_links(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce links to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "parent": nodes[parent[is_non_root]]}


def _union_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            union_links(links["node"].to_numpy(), links["parent"].to_numpy())
        )


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure: those with several parents, or both a parent and children."""
    grandparent_links = forest.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    links_by_node = grandparent_links.unionByName(
        forest.select("parent"), allowMissingColumns=True
    ).groupBy("parent")
    node_stats = links_by_node.agg(
        count("grandparent").alias("parents"),
        count_if(isnull("grandparent")).alias("children"),
        F.min("grandparent").alias("grandparent"),
    )
    return node_stats.where("parents > 1 OR (parents = 1 AND children > 0)").drop(
        "parents"
    )

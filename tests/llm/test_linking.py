"""Tests for common deduplication steps: shared keys, union-find, skewed joins and intermediate tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from nightaudit.llm import postings, union_find
from nightaudit.llm.similarity import jaccard_matrix
from nightaudit.llm.tables import Workspace, join_groups, materialize_result
from nightaudit.llm.union_find import LINK_SCHEMA, connected_components
from nightaudit.session import setting
from tests.llm.corpus import to_multiset, without_broadcasts


def test_find_shared_keys_returns_all_ids_across_shards(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_SHARD", 700)
    rng = random.Random(0)
    rows = [
        (rng.choice([7, rng.randint(-4000, 4000) << 51]), rng.randint(-900, 900), "")
        for _ in range(9000)
    ]
    rows += [(99_999, 1, "")] * 50
    ids_by_key = defaultdict(set)
    for key, doc_id, _ in rows:
        ids_by_key[key].add(doc_id)

    def extract_postings(batch):
        return batch["key"].to_numpy(), batch["holder"].to_numpy()

    with Workspace(spark) as workspace:
        postings_df = spark.createDataFrame(
            rows, "key long, holder long, text string"
        ).repartition(3)
        actual = to_multiset(
            postings.find_shared_keys(
                workspace, postings_df, extract_postings, len(rows)
            )
        )
    assert set(actual) == {
        (key, doc_id, min(ids))
        for key, ids in ids_by_key.items()
        if len(ids) > 1
        for doc_id in ids
    }


def test_count_shared_keys_ignores_keys_unique_to_one_id(spark):
    keys_by_id = {1: [10, 20, 30], 2: [10, 20, 40], 3: [10], 4: [50, 50]}
    rows = [
        (key << 56, doc_id, "") for doc_id, keys in keys_by_id.items() for key in keys
    ]

    def extract_postings(batch):
        return batch["key"].to_numpy(), batch["holder"].to_numpy()

    postings_df = spark.createDataFrame(rows, "key long, holder long, text string")
    for num_partitions in (1, 4):
        counts_df = postings.count_shared_keys(
            postings_df.repartition(num_partitions), extract_postings, len(rows)
        )
        assert dict(counts_df.collect()) == {1: 2, 2: 2, 3: 1}


def test_union_find_handles_long_shuffled_path_and_large_star_graph(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 700)
    rng = random.Random(1)
    path = rng.sample(range(-1000, 1000), 2000)
    edges = [*zip(path, path[1:]), *((9000, leaf) for leaf in range(5000, 8000))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    rng.shuffle(edges)
    with Workspace(spark) as workspace:
        actual = to_multiset(
            connected_components(
                workspace, workspace.store(spark.createDataFrame(edges, LINK_SCHEMA))
            )
        )
    star_component = [(node, 5000) for node in [*range(5001, 8000), 9000]]
    assert actual == Counter(
        [*((node, -1000) for node in range(-999, 1000)), *star_component, (2001, 2000)]
    )


def test_jaccard_matrix_is_exact():
    rng = random.Random(2)
    sets = [set(rng.sample(range(6000), rng.randint(1, 4000))) for _ in range(12)] + [
        {-1}
    ]
    matrix = jaccard_matrix(tuple(np.array(list(values)) for values in sets))
    assert all(
        matrix[i, j] == len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        for j in range(13)
        for i in range(j)
    )


def test_join_spreads_skewed_key_across_partitions_without_broadcast(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    groups_df = materialize_result(skewed_df.groupBy("key").count().where("key != 1"))
    with without_broadcasts(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = join_groups(
            skewed_df, groups_df, "key", size="count", spread_by=["id"], how="left"
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"))
            .collect()
        )
        assert to_multiset(joined_df.select("count")) == {
            (10_000,): 10_000,
            (1,): 19_999,
            (None,): 1,
        }
    assert max(partition.rows for partition in partition_counts) < 6000


def test_workspace_cleans_up_only_its_own_tables_on_error(spark):
    materialized_df = materialize_result(spark.range(3))
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        temp_file = Path(urlparse(workspace.store(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.exists()
        raise ZeroDivisionError
    assert not temp_file.exists() and materialized_df.count() == 3

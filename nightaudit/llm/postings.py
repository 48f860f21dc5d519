"""Sharded postings for finding the few hash keys shared by multiple items, among many unique keys.

A posting is a (key, holder) pair, where the holder identifies the item that has the key. Each document produces
hundreds of LSH band keys or text fingerprints. Shuffling them as individual rows would cost far more than computing
them, so each task packs them into binary blocks by shard, and Spark shuffles and groups the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightaudit.llm.arrays import ranges, find_runs, split
from nightaudit.llm.tables import Workspace
from nightaudit.llm.texts import as_bytes, slice_batches

POSTINGS_PER_SHARD = 200_000

# When a key has multiple holders in a task's buffer, the smallest is the delegate and the rest are its followers.
ALONE, DELEGATE, FOLLOWER = 0, 1, 2

PostingFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    workspace: Workspace,
    rows: DataFrame,
    posting_fn: PostingFunction,
    expected_postings: int,
) -> DataFrame:
    """Return each ``holder`` of every ``key`` with at least two distinct holders, with the smallest as ``leader``.

    ``posting_fn`` maps a batch of rows to uniformly distributed 64-bit keys and their holders. Duplicate (key, holder)
    postings may appear more than once in the result.

    To limit skew, a delegate is shuffled to its key's shard on behalf of its followers, so a hot key adds only one
    posting per block to that shard. Followers are distributed across all shards and get their leader by joining to
    their delegate. A retried task must assign the same roles, so each partition is sorted by its first column, which
    must fully determine a row's postings.
    """
    shards = _group_by_shard(rows, posting_fn, expected_postings)
    postings = workspace.store(
        shards.applyInArrow(
            _resolve_shard_leaders, "key long, holder long, leader long, role byte"
        )
    )
    role = col("role")
    delegates = postings.where(role == DELEGATE).select(
        "key", col("holder").alias("delegate"), "leader"
    )
    followers = postings.where(role == FOLLOWER).select(
        "key", "holder", col("leader").alias("delegate")
    )
    resolved_followers = followers.join(delegates, ["key", "delegate"]).drop("delegate")
    return postings.where(role != FOLLOWER).drop("role").unionByName(resolved_followers)


def count_shared_keys(
    rows: DataFrame, posting_fn: PostingFunction, expected_postings: int
) -> DataFrame:
    """Count the rows ``find_shared_keys`` would return per ``holder``, as ``shared``, without materializing them."""
    counts = _group_by_shard(rows, posting_fn, expected_postings).applyInArrow(
        _count_by_holder, "holder long, shared long"
    )
    return counts.groupBy("holder").agg(F.sum("shared").alias("shared"))


def _group_by_shard(
    rows: DataFrame, posting_fn: PostingFunction, expected_postings: int
) -> GroupedData:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = num_partitions * (
        expected_postings // (num_partitions * POSTINGS_PER_SHARD) + 1
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in slice_batches(batches):
            buffer.append(posting_fn(batch))
            num_buffered += len(buffer[-1][0])
            if num_buffered >= POSTINGS_PER_SHARD:
                yield from _pack_postings(buffer, num_shards)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield from _pack_postings(buffer, num_shards)

    packs = rows.sortWithinPartitions(rows[0]).mapInArrow(
        pack_partition, "shard int, role byte, postings binary"
    )
    return packs.repartitionById(num_partitions, "shard").groupBy("shard")


def _sorted_unique_indices(keys: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct posting, sorted by key and holder.

    Only the few tied keys need the slower lexicographic sort.
    """
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    tied = np.flatnonzero(np.repeat(lengths > 1, lengths))
    order[tied] = order[tied][
        np.lexsort((order[tied], holders[order[tied]], keys[order[tied]]))
    ]
    return np.delete(
        order, np.delete(tied, find_runs(keys[order[tied]], holders[order[tied]])[0])
    )


def _pack_postings(
    buffer: list[tuple[np.ndarray, np.ndarray]], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Assign roles to a task's buffered postings and serialize them into one row per role and key range."""
    keys, holders = (np.concatenate(column).view(np.int64) for column in zip(*buffer))
    order = _sorted_unique_indices(keys, holders)
    postings = np.column_stack([keys[order], holders[order]])
    starts, lengths = find_runs(postings[:, 0])
    singletons = starts[lengths == 1]
    delegates = starts[lengths > 1]
    n_followers = lengths[lengths > 1] - 1
    postings_by_role = {
        ALONE: postings.take(singletons, axis=0),
        DELEGATE: postings[delegates],
        FOLLOWER: np.column_stack(
            [
                postings[ranges(delegates + 1, n_followers)],
                np.repeat(postings[delegates, 1], n_followers),
            ]
        ),
    }
    for role, rows in postings_by_role.items():
        shard_ids = ((rows[:, 0] >> 32) + (1 << 31)) * num_shards >> 32
        starts, lengths = find_runs(shard_ids)
        salt = int(holders.sum()) % num_shards if role == FOLLOWER else 0
        yield pa.record_batch(
            {
                "shard": pa.array((shard_ids[starts] + salt) % num_shards, pa.int32()),
                "role": np.full(len(starts), role, np.int8),
                "postings": pa.array(
                    [block.tobytes() for block in split(rows, lengths)], pa.binary()
                ),
            }
        )


def _resolve_shard_leaders(packs: pa.Table) -> pa.Table:
    """Return a shard's shared postings with their leaders. For followers, ``leader`` holds the delegate instead."""

    def unpack(role: int, num_columns: int) -> np.ndarray:
        blobs = as_bytes(packs["postings"].filter(packs["role"].to_numpy() == role))
        return np.frombuffer(b"".join(blobs), np.int64).reshape(-1, num_columns).T

    delegates = unpack(DELEGATE, 2)
    followers = unpack(FOLLOWER, 3)
    keys, holders = map(np.concatenate, zip(delegates, unpack(ALONE, 2)))
    order = _sorted_unique_indices(keys, holders)
    starts, lengths = find_runs(keys[order])
    is_shared = (lengths > 1) | (order[starts] < delegates.shape[1])
    starts = starts[is_shared]
    lengths = lengths[is_shared]
    shared_indices = order[ranges(starts, lengths)]
    roles = np.append(
        np.where(shared_indices < delegates.shape[1], DELEGATE, ALONE),
        np.full(followers.shape[1], FOLLOWER),
    )
    return pa.table(
        {
            "key": np.append(keys[shared_indices], followers[0]),
            "holder": np.append(holders[shared_indices], followers[1]),
            "leader": np.append(
                np.repeat(holders[order[starts]], lengths), followers[2]
            ),
            "role": roles.astype(np.int8),
        }
    )


def _count_by_holder(packs: pa.Table) -> pa.Table:
    holders, counts = np.unique(
        _resolve_shard_leaders(packs)["holder"].to_numpy(), return_counts=True
    )
    return pa.table({"holder": holders, "shared": counts})

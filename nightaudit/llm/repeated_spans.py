"""Remove byte spans that duplicate an earlier document, using suffix arrays over shuffled blocks.

A window is a substring of ``length`` bytes. A single suffix array over the corpus would have to shuffle every window,
so the corpus is partitioned into blocks that co-locate equal windows:

1. A window's anchor is the minimum fingerprint of its shorter substrings (a minimizer), so equal windows have equal
   anchors.
2. An anchor's home is one of the text pieces that contain it. A window whose anchor occurs in no other piece cannot be
   a duplicate. Consecutive windows with the same home are shuffled together as one passage.
3. Passages are hash-partitioned into blocks by home. Each block's suffix array and longest common prefix (LCP) array
   identify the equal windows.
4. A skewed home is salted across several blocks, each of which forwards only its local earliest occurrences. These go
   through a second pass that uses the whole window as the anchor and its earliest piece as the home, which is
   replicated to every salt. The second pass finds all duplicates regardless of salting.

Fingerprints are used only for partitioning; nothing is removed without an exact byte comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from nightaudit.llm.arrays import (
    GOLDEN_GAMMA,
    doubling_steps,
    find,
    segment_ids,
    ranges,
    find_runs,
    mix64,
)
from nightaudit.llm.postings import find_shared_keys
from nightaudit.llm.suffix_array import adjacent_common_prefixes, suffix_array
from nightaudit.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    document_key,
    join_groups,
    materialize_result,
)
from nightaudit.llm.texts import Columns, as_bytes, id_and_text, map_slices, utf8

PIECE_WINDOWS = 1 << 13
BLOCK_BYTES = 1 << 18
HOT_HOME_BYTES = 1 << 19

UNMARKED, REPEATED, UNDECIDED = 0, 1, 2


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller id. Matching always uses the original input. Spans are the maximal removed ranges, from ``start`` to
    ``end`` (exclusive); they may split a character, so ``kept`` is binary. Null text is treated as empty. Rows that
    share an id are not deduplicated against each other, and duplicate rows get the same result.
    """
    pieces = _pieces(docs, length)
    with Workspace(docs.sparkSession) as work:
        marked = _find_repeated_windows(
            work, pieces, length, anchor_length=(length + 1) // 2
        )
        undecided = marked.where(col("mark") == UNDECIDED)
        if not undecided.isEmpty():
            ordered = undecided.orderBy(*DOCUMENT_KEY, "start").withColumn(
                "piece", monotonically_increasing_id()
            )
            marked = marked.unionByName(
                _find_repeated_windows(
                    work, work.store(ordered.select(*pieces.columns)), length, length
                )
            )
        repeats_by_doc = marked.where(col("mark") == REPEATED).groupBy(*DOCUMENT_KEY)
        spans = materialize_result(
            repeats_by_doc.agg(
                sort_array(collect_set(struct("start", "end"))).alias("covered")
            )
        )

    texts = id_and_text(docs, *document_key()).join(spans, DOCUMENT_KEY, "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_slices(texts.select("doc_id", "text", "covered"), _cut_out, schema)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, so that each window lies in exactly one piece."""
    texts = docs.select(*document_key(), col("text").cast("binary")).where(
        F.length("text") >= length
    )
    starts = sequence(lit(0), F.length("text") - length, lit(PIECE_WINDOWS))
    return texts.withColumn("start", explode(starts)).select(
        xxhash64(*DOCUMENT_KEY, "start").alias("piece"),
        *DOCUMENT_KEY,
        col("start").cast("long"),
        substring("text", col("start") + 1, PIECE_WINDOWS + length - 1).alias("text"),
    )


def _find_repeated_windows(
    work: Workspace, pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return runs of ``REPEATED`` windows, plus the runs left ``UNDECIDED`` by salting, which include their text."""

    def mark_block(passages: pa.Table) -> pa.Table:
        return _mark_repeated_windows(passages, length)

    passages = work.store(_find_shared_passages(work, pieces, length, anchor_length))
    home_sizes = passages.groupBy("home").agg(
        F.sum(F.length("text")).alias("bytes"), count("*").alias("passages")
    )
    hot_homes = work.store(home_sizes.where(col("bytes") > HOT_HOME_BYTES))
    num_salts = coalesce(ceil(col("bytes") / HOT_HOME_BYTES), lit(1))
    passage_salt = array(pmod(xxhash64("piece", "start"), num_salts))
    target_salts = when(
        col("piece") == col("home"), sequence(lit(0), num_salts - 1)
    ).otherwise(passage_salt)
    salted = join_groups(
        passages, hot_homes, "home", size="passages", spread_by=["piece"], how="left"
    )
    salted = salted.select(
        "*", (num_salts > 1).alias("split"), explode(target_salts).alias("part")
    )

    block_id = pmod(
        xxhash64("home", "part"), lit(_total_bytes(passages) // BLOCK_BYTES + 1)
    ).alias("block")
    # Deduplicate first: duplicate input rows produce identical passages, which salting cannot spread out.
    blocks = (
        salted.select(block_id, *DOCUMENT_KEY, "start", "split", "text")
        .distinct()
        .groupBy("block")
    )
    schema = "id long, text_hash long, start long, end long, mark long, text binary"
    return work.store(blocks.applyInArrow(mark_block, schema))


def _find_shared_passages(
    work: Workspace, pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the maximal passages of each piece whose window anchors all have the same ``home``."""

    def build_anchor_postings(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        anchors, piece_idx, _, _ = _anchor_runs(part["text"], length, anchor_length)
        return anchors, part["piece"].to_numpy()[piece_idx]

    def extract_passages(part: pa.RecordBatch) -> Columns:
        anchors, piece_idx, offsets, window_counts = _anchor_runs(
            part["text"], length, anchor_length
        )
        shared_anchors, homes = (
            column.to_numpy() for column in part["homes"].flatten().flatten()
        )
        order = np.argsort(shared_anchors)
        match_idx = find(shared_anchors[order], anchors)
        anchor_homes = np.where(match_idx >= 0, homes[order][match_idx], 0)
        starts, counts = find_runs(piece_idx, anchor_homes, match_idx >= 0)
        starts, last_idx = (
            starts[match_idx[starts] >= 0],
            (starts + counts - 1)[match_idx[starts] >= 0],
        )
        start_offsets = offsets[starts]
        end_offsets = offsets[last_idx] + window_counts[last_idx] + length - 1
        texts = as_bytes(part["text"])[piece_idx[starts]]
        return {
            **{
                name: part[name].take(piece_idx[starts])
                for name in ("piece", *DOCUMENT_KEY)
            },
            "start": part["start"].to_numpy()[piece_idx[starts]] + start_offsets,
            "home": anchor_homes[starts],
            "text": [
                text[start:end]
                for text, start, end in zip(texts, start_offsets, end_offsets)
            ],
        }

    expected_anchors = 2 * _total_bytes(pieces) // (length - anchor_length + 2)
    shared_keys = find_shared_keys(
        work, pieces.select("piece", "text"), build_anchor_postings, expected_anchors
    )
    homes = shared_keys.groupBy(col("holder").alias("piece")).agg(
        collect_set(struct("key", "leader")).alias("homes")
    )
    schema = "piece long, id long, text_hash long, start long, home long, text binary"
    return map_slices(pieces.join(homes, "piece"), extract_passages, schema)


def _total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.length("text"))).first()[0] or 0


def _anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start offset and window count of each run of windows that share an anchor."""
    data, sizes = utf8(texts)
    padded = np.append(data, np.zeros(anchor_length + 8, np.uint8))
    packed_bytes = np.ndarray(
        len(data) + anchor_length, "<u8", padded, strides=1
    ).copy()
    fingerprints = np.zeros(len(data), np.uint64)
    for offset in range(0, anchor_length, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - anchor_length, 0))
        fingerprints += packed_bytes[offset : offset + len(data)] << excess_bits
        fingerprints ^= fingerprints >> np.uint64(32)
        fingerprints *= GOLDEN_GAMMA
    for step in doubling_steps(length - anchor_length + 1):
        fingerprints = np.minimum(fingerprints[:-step], fingerprints[step:])

    ends = np.cumsum(sizes)
    is_run_start = np.append(True, fingerprints[1:] != fingerprints[:-1])
    is_run_start[ends - sizes] = is_run_start[ends[:-1] - length + 1] = True
    starts = np.flatnonzero(is_run_start)
    window_counts = np.diff(starts, append=len(fingerprints))
    text_idx = np.searchsorted(ends, starts, side="right")
    in_bounds = starts <= ends[text_idx] - length
    offsets = starts - (ends - sizes)[text_idx]
    return (
        mix64(fingerprints[starts[in_bounds]]).view(np.int64),
        text_idx[in_bounds],
        offsets[in_bounds],
        window_counts[in_bounds],
    )


def _mark_repeated_windows(passages: pa.Table, length: int) -> pa.Table:
    """Mark windows that also occur in an earlier document. Equal windows are adjacent in the suffix array."""
    data, sizes = utf8(passages["text"])
    passage_idx = segment_ids(sizes)
    offsets = ranges(0, sizes)
    suffixes = suffix_array(data, length)
    substring_ids = np.cumsum(adjacent_common_prefixes(data, suffixes, length) < length)
    in_bounds = (offsets <= sizes[passage_idx] - length)[suffixes]
    suffixes = suffixes[in_bounds]
    doc_ids = passages["id"].to_numpy()[passage_idx[suffixes]]
    starts, counts = find_runs(substring_ids[in_bounds])
    is_repeated = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    is_split = passages["split"].to_numpy()[passage_idx[suffixes]]

    marks = np.full(len(data), UNMARKED)
    marks[suffixes] = np.where(
        is_repeated, REPEATED, np.where(is_split, UNDECIDED, UNMARKED)
    )
    starts, counts = find_runs(marks, passage_idx)
    starts, ends = (
        starts[marks[starts] != UNMARKED],
        (starts + counts + length - 1)[marks[starts] != UNMARKED],
    )
    doc_offsets = passages["start"].to_numpy()[passage_idx[starts]] + offsets[starts]
    texts = [
        data[start:end].tobytes() if marks[start] == UNDECIDED else None
        for start, end in zip(starts, ends)
    ]
    return pa.table(
        {
            **{name: passages[name].take(passage_idx[starts]) for name in DOCUMENT_KEY},
            "start": doc_offsets,
            "end": doc_offsets + ends - starts,
            "mark": marks[starts],
            "text": pa.array(texts, pa.binary()),
        }
    )


def _cut_out(part: pa.RecordBatch) -> Columns:
    spans_per_text, kept_texts = [], []
    for text, raw_spans in zip(as_bytes(part["text"]), part["covered"].to_pylist()):
        merged_spans = []
        for span in raw_spans or []:
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged_spans)],
            [*(span["start"] for span in merged_spans), len(text)],
        )
        spans_per_text.append(merged_spans)
        kept_texts.append(b"".join(text[start:end] for start, end in gaps))
    n_bytes = pc.binary_length(part["text"]).fill_null(0)
    return {
        "doc_id": part["doc_id"],
        "n_bytes": n_bytes,
        "spans": spans_per_text,
        "kept": kept_texts,
    }

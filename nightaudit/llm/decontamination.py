"""Detect benchmark contamination in a corpus with a positional inverted index, using only native Spark operators.

A word is a run of digits, letters and non-ASCII characters, with A to Z lowercased. Each benchmark item is split into
overlapping phrases of a fixed number of words. Phrase lookup starts from the rarest word: its postings generate
candidates, the second rarest word prunes nearly all false positives, and the other words verify the rest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    reverse,
    sequence,
    signum,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from nightaudit.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    document_key,
    join_groups,
    materialize_result,
    keyed_rows,
)
from nightaudit.operators.joins import fits_broadcast

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# End-of-document sentinel. Each document has one posting for it, whose position equals the word count.
END = ""
# Identifies a candidate match. The anchor is the position of the phrase's rarest word.
CANDIDATE_KEY = ["phrase_id", *DOCUMENT_KEY, "anchor"]


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build postings with the ``term``, the document key and the zero-based word ``position``.

    A full index can be reused for any benchmark. If a materialized table of query ``terms`` is given and fits within
    the broadcast threshold, postings for other terms are filtered out map-side.
    """
    words = array_append(_words("text"), END)
    postings = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, posexplode(words).alias("position", "word")
    )
    postings = postings.select(
        _lower_ascii(col("word")).alias("term"), *DOCUMENT_KEY, "position"
    )
    if terms is None:
        return postings
    return _prefilter_postings(
        postings,
        terms.select("term").union(docs.sparkSession.range(1).select(lit(END))),
    )


def benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``phrase`` of ``window`` consecutive words, with the ``items`` that contain it.

    An item shorter than the window yields one phrase, and an item without words yields none.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        transform(_words("text"), _lower_ascii).alias("words"),
    )
    starts = sequence(lit(1), greatest(array_size("words") - window + 1, lit(1)))
    item_windows = items.where(array_size("words") > 0).withColumn(
        "start", explode(starts)
    )
    phrase = array_join(F.slice("words", "start", window), " ").alias("phrase")
    return item_windows.groupBy(phrase).agg(collect_set("item_id").alias("items"))


def find_phrases(
    workspace: Workspace, index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Search a materialized index for distinct phrases. Return the phrase row, document key and span of each match.

    A match contains the words of ``phrase`` in order from position ``first`` to ``last``, with ``gaps`` other words in
    between, at most ``slop``. The shortest match around each occurrence of the rarest word is returned, so every exact
    occurrence appears with zero gaps. High-frequency terms and phrases are salted in every join to avoid skew.
    """
    plans = workspace.store(_plan_phrase_queries(workspace, index, phrases))
    salt_options = {"size": "frequency", "spread_by": [*DOCUMENT_KEY, "anchor"]}

    # A single-word phrase has no second rarest word, so it is checked against its only word.
    probe = expr(
        "struct(phrase_id, anchor_offset, slots[least(1, length - 1)] AS slot)"
    )
    probes_by_term = plans.groupBy(expr("slots[0].term AS term"), "frequency").agg(
        collect_list(probe).alias("trials")
    )
    rarest_terms = workspace.store(probes_by_term.select("term"))
    probe_terms = workspace.store(
        plans.select(probe["slot"]["term"].alias("term")).distinct()
    )
    anchors = _prefilter_postings(index, rarest_terms).withColumnRenamed(
        "position", "anchor"
    )
    anchors = join_groups(
        anchors, workspace.store(probes_by_term), "term", **salt_options
    )
    probes = anchors.select(*DOCUMENT_KEY, "anchor", inline("trials"))
    candidates = workspace.store(
        _intersect_postings(probes, _prefilter_postings(index, probe_terms), slop)
        .select(*CANDIDATE_KEY)
        .distinct()
    )

    slots = join_groups(
        candidates, plans.drop("wanted"), "phrase_id", **salt_options
    ).withColumn("slot", explode("slots"))
    candidate_docs = workspace.store(candidates.select(*DOCUMENT_KEY).distinct())
    term_hits = _intersect_postings(
        slots, _prefilter_postings(index, candidate_docs), slop
    ).groupBy(*CANDIDATE_KEY, "anchor_offset", "length")
    term_hits = term_hits.agg(
        sort_array(collect_set(struct("offset", "position"))).alias("found")
    )
    spans = term_hits.select(
        "*",
        _extend_match(reverse("found"), -1).alias("left"),
        _extend_match(col("found"), 1).alias("right"),
    )
    matches = spans.where("left.offset = 0 AND right.offset = length - 1").selectExpr(
        *CANDIDATE_KEY,
        "left.position AS first",
        "right.position AS last",
        "last - first + 1 - length AS gaps",
    )
    phrase_matches = join_groups(
        matches.where(col("gaps") <= slop),
        plans.drop("slots"),
        "phrase_id",
        **salt_options,
    )
    return phrase_matches.select("wanted.*", *DOCUMENT_KEY, "first", "last", "gaps")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the exact-match word count and the matching benchmark items for each input row.

    ``n_hit`` counts the words covered by exact phrase matches, and a document is ``contaminated`` if it is positive.
    ``items`` lists the IDs of items with an exact match, sorted as strings. ``near_items`` lists those that match only
    with up to ``slop`` words inserted. Null text has zero words. Items with a null ID count toward ``n_hit`` but are
    not listed. Duplicate rows get identical results.
    """
    with Workspace(docs.sparkSession) as workspace:
        index, hits = _find_contamination(workspace, docs, benchmark, window, slop)
        end_postings = index.where(col("term") == END)
        doc_lengths = end_postings.groupBy(*DOCUMENT_KEY).agg(
            F.max("position").cast("long").alias("n_words")
        )
        doc_stats = (
            docs.select("doc_id", *document_key())
            .join(doc_lengths, DOCUMENT_KEY)
            .join(hits, DOCUMENT_KEY, "left")
        )
        empty_array = array().cast("array<string>")
        n_hit = coalesce("n_hit", lit(0))
        report = doc_stats.select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", empty_array).alias("items"),
            coalesce(array_except("all_items", "items"), empty_array).alias(
                "near_items"
            ),
            (n_hit > 0).alias("contaminated"),
        )
        return materialize_result(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark phrase with up to ``slop`` words inserted. All columns are preserved."""
    with Workspace(docs.sparkSession) as workspace:
        _, hits = _find_contamination(workspace, docs, benchmark, window, slop)
        contaminated = materialize_result(hits.select(*DOCUMENT_KEY))
    return (
        keyed_rows(docs).join(contaminated, DOCUMENT_KEY, "left_anti").select("row.*")
    )


def _find_contamination(
    workspace: Workspace, docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized index and one row per matching document. Item lists are bounded by the benchmark size."""
    phrases = workspace.store(benchmark_phrases(benchmark, window))
    terms = workspace.store(
        phrases.select(explode(split("phrase", " ")).alias("term")).distinct()
    )
    index = workspace.store(build_index(docs, terms))
    matches = workspace.store(find_phrases(workspace, index, phrases, slop))

    hit_positions = matches.where("gaps = 0").select(
        *DOCUMENT_KEY, explode(sequence("first", "last")).alias("position")
    )
    hit_counts = hit_positions.groupBy(*DOCUMENT_KEY).agg(
        count_distinct("position").alias("n_hit")
    )
    matched_items = (
        matches.withColumn("item_id", explode_outer("items"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(when(col("gaps") == 0, col("item_id")))).alias(
                "items"
            ),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
    )
    return index, matched_items.join(hit_counts, DOCUMENT_KEY, "left")


def _words(text_col: str) -> Column:
    return array_remove(split(coalesce(text_col, lit("")), SEPARATORS), "")


def _lower_ascii(word: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but is safe only for pure ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _plan_phrase_queries(
    workspace: Workspace, index: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return ``slots`` (rarest term first) and the lowest ``frequency`` for each phrase whose terms are all indexed."""
    words = posexplode(split("phrase", " ")).alias("offset", "term")
    frequencies = workspace.store(
        index.groupBy("term").agg(count("*").alias("frequency"))
    )
    phrase_terms = phrases.select(struct("*").alias("wanted"), words).join(
        frequencies, "term"
    )
    slot = struct("frequency", "offset", "term")
    phrase_slots = phrase_terms.groupBy("wanted").agg(
        sort_array(collect_list(slot)).alias("slots")
    )
    return phrase_slots.where(
        "size(slots) = size(split(wanted.phrase, ' '))"
    ).selectExpr(
        "monotonically_increasing_id() AS phrase_id",
        "wanted",
        "slots",
        "size(slots) AS length",
        "slots[0].frequency AS frequency",
        "slots[0].offset AS anchor_offset",
    )


def _prefilter_postings(postings: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Drop non-matching postings before the shuffle, if ``filter_keys`` is small enough to broadcast."""
    return (
        postings.join(broadcast(filter_keys), filter_keys.columns, "left_semi")
        if fits_broadcast(filter_keys)
        else postings
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to the postings of their ``slot`` term at its offset from the anchor, allowing for ``slop``.

    The join key combines document, position and term, so a frequent term does not become a hot key.
    """
    distance = col("slot.offset") - col("anchor_offset")
    expected_position = col("anchor") + distance
    positions = sequence(
        expected_position, expected_position + signum(distance).cast("int") * slop
    )
    probes = candidates.select(
        "*", "slot.offset", "slot.term", explode(positions).alias("position")
    )
    return probes.join(postings, [*DOCUMENT_KEY, "position", "term"])


def _extend_match(term_hits: Column, direction: int) -> Column:
    """Greedily extend a match from the anchor in one direction, taking the nearest occurrence of each next word."""

    def advance(acc: Column, word: Column) -> Column:
        is_next_word = (word["offset"] == acc["offset"] + direction) & (
            (word["position"] - acc["position"]) * direction > 0
        )
        return when(is_next_word, word).otherwise(acc)

    return aggregate(
        term_hits,
        struct(col("anchor_offset").alias("offset"), col("anchor").alias("position")),
        advance,
    )

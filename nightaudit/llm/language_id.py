"""Language identification by the rank order of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from nightaudit.llm.arrays import find, segment_ids, ranges, find_runs
from nightaudit.llm.tables import Workspace
from nightaudit.llm.texts import (
    Columns,
    code_points,
    id_and_text,
    map_characters,
    map_slices,
    sum_per_text,
)
from nightaudit.operators.sequences import top_rows_per_group

UNDETERMINED = "und"

# An n-gram is packed into one integer as up to three left-aligned 21-bit code points. A space marks a word boundary.
MAX_NGRAM_LENGTH = 3
CODE_POINT_BITS = 21
SPACE = ord(" ")

# Profiles are broadcast, so their total size is capped. This allows 1,000 languages at the default profile size.
MOST_PROFILE_GRAMS = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams, most frequent first. ``size`` is also the distance penalty for a missing n-gram."""

    grams: dict[str, np.ndarray]
    size: int


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count the n-grams of all texts with a non-null ``lang``, and keep the ``size`` most frequent per language.

    N-grams consist of one to three lowercased letters or word boundaries. Ties are broken by code point order.
    Duplicate rows are counted separately. Languages whose texts contain no letters are skipped.
    """

    def count_by_language(batch: pa.RecordBatch) -> Columns:
        languages = batch["lang"].dictionary_encode()
        language_ids, grams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy().astype(np.int64)
        )
        return {
            "lang": languages.dictionary.take(language_ids),
            "gram": grams,
            "count": counts,
        }

    labelled_docs = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), col("text").cast("string")
    )
    partial_counts = map_slices(
        labelled_docs,
        count_by_language,
        "lang string, gram long, count long",
        slice_bytes=1 << 20,
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    with Workspace(docs.sparkSession) as workspace:
        top_grams = workspace.store(
            top_rows_per_group(
                total_counts, ["lang"], [desc("count"), "gram"], size, "rank"
            )
        )
        if top_grams.count() > MOST_PROFILE_GRAMS:
            raise ValueError(
                f"The profiles hold over {MOST_PROFILE_GRAMS} n-grams; is `lang` really a language?"
            )
        profiles_pdf = top_grams.toPandas().sort_values(["lang", "rank"])
    return LanguageProfiles(
        {lang: rows["gram"].to_numpy() for lang, rows in profiles_pdf.groupby("lang")},
        size,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    N-grams are ranked over the full text. The out-of-place distance to a profile sums the rank differences of the top
    ``document_grams`` n-grams, and the score is ``1 - distance / max_distance``. Ties between languages are broken by
    code point order. Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    profiles.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(_rank_tables(profiles))
    languages = np.array([UNDETERMINED, *sorted(profiles.grams)], dtype=object)
    max_penalty = profiles.size

    def predict_languages(batch: pa.RecordBatch) -> Columns:
        text_ids, grams, counts = _count_ngrams(batch["text"], np.arange(len(batch)))
        order = np.argsort(
            text_ids * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        n_grams = np.bincount(text_ids, minlength=len(batch))
        rank = ranges(0, n_grams)
        grams = grams[order[rank < document_grams]]
        rank = rank[rank < document_grams]
        n_grams = np.minimum(n_grams, document_grams)

        unique_grams, inverse_indices = np.unique(grams, return_inverse=True)
        distances = [np.where(n_grams > 0, np.inf, 0)]
        for profile_grams, profile_ranks in broadcast_ranks.value:
            indices = find(profile_grams, unique_grams)[inverse_indices]
            out_of_place = np.where(
                indices >= 0,
                np.minimum(abs(profile_ranks[indices] - rank), max_penalty),
                max_penalty,
            )
            distances.append(sum_per_text(out_of_place, n_grams))
        best_indices = np.argmin(distances, axis=0)
        score = np.where(
            best_indices > 0,
            1 - np.min(distances, axis=0) / np.maximum(n_grams * max_penalty, 1),
            0.0,
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": languages[best_indices],
            "score": score,
        }

    return map_slices(
        id_and_text(docs),
        predict_languages,
        "doc_id long, lang_pred string, score double",
    )


def gram_text(gram: int) -> str:
    """Decode a packed n-gram into a string."""
    points = (
        int(gram) >> CODE_POINT_BITS * position & (1 << CODE_POINT_BITS) - 1
        for position in reversed(range(MAX_NGRAM_LENGTH))
    )
    return "".join(chr(point) for point in points if point)


def _rank_tables(profiles: LanguageProfiles) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (np.sort(grams), np.argsort(grams))
        for _, grams in sorted(profiles.grams.items())
    ]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Return group IDs, n-grams and counts, sorted by group and n-gram."""
    points, lengths = code_points(texts)
    points = map_characters(
        points, lambda char: ord(char.lower()[0]) if char.isalpha() else SPACE
    )
    # Prepend a word boundary to each text, and pad the last text so its final n-grams are complete.
    points = np.append(
        np.insert(points, np.cumsum(lengths) - lengths, SPACE), [SPACE, SPACE]
    )
    alphabet = np.append(0, np.flatnonzero(np.bincount(points)))
    # Dictionary-encode the letters that occur, to leave room for the group ID in a 64-bit sort key.
    bits = len(alphabet).bit_length()
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[points]
    is_letter = points != SPACE

    unigrams = (
        group_ids.astype(np.uint64)[segment_ids(lengths + 1)] << bits | symbols[:-2]
    ) << 2 * bits
    bigrams = unigrams | symbols[1:-1] << bits
    trigrams = bigrams | symbols[2:]
    keys = np.concatenate(
        [
            unigrams[is_letter[:-2]],
            bigrams[is_letter[:-2] | is_letter[1:-1]],
            trigrams[is_letter[1:-1]],
        ]
    )
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts]
    grams = np.zeros(len(starts), np.int64)
    for position in range(MAX_NGRAM_LENGTH):
        grams |= (
            alphabet[(keys >> position * bits).view(np.int64) & (1 << bits) - 1]
            << position * CODE_POINT_BITS
        )
    return (keys >> MAX_NGRAM_LENGTH * bits).view(np.int64), grams, counts

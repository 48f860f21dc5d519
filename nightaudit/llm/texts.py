"""Handing texts to tasks in small Arrow slices, and reading a slice as bytes, characters or words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"

# Working arrays are tens of times larger than their text, so slices are kept small enough for the processor's cache.
SLICE_BYTES = 1 << 17
SLICE_ROWS = 1024

Columns = Mapping[str, pa.Array | np.ndarray | list]


def id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """Just ``doc_id`` as a long, ``text``, and the given expressions."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"), *more)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into at most ``SLICE_ROWS`` rows and ``slice_bytes`` of ``text``. A longer text stands alone."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
            slice_bytes // SLICE_ROWS,
        )
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        ends, ends[start] - sizes[start] + slice_bytes, side="right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace each slice of rows that have a ``text`` by the columns computed from it."""
    types = arrow_schema(schema)

    def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(compute(part), schema=types)

    each_slice.__name__ = compute.__name__
    return rows.mapInArrow(each_slice, schema)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a ``bytes`` object; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's number of them."""
    parts = as_bytes(texts)
    return np.frombuffer(b"".join(parts), np.uint8), np.fromiter(
        map(len, parts), np.int64, len(parts)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts end to end, and each text's number of them."""
    parts = [text.decode(errors="replace") for text in as_bytes(texts)]
    points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    return points, np.fromiter(map(len, parts), np.int64, len(parts))


def map_characters(points: np.ndarray, convert: Callable[[str], int]) -> np.ndarray:
    """Apply a function to every character, calling it once for each distinct one."""
    table = np.bincount(points)
    present = np.flatnonzero(table)
    table[present] = [convert(chr(point)) for point in present]
    return table[points]


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The matches of ``WORD`` in all texts end to end, and the number of the text that each comes from."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.flatten()
    filled = pc.greater(pc.binary_length(parts), 0)
    return parts.filter(filled), pc.list_parent_indices(split).filter(filled).to_numpy()


def sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each text's total of integers or flags that lie end to end."""
    totals = np.zeros(len(lengths), np.int64)
    totals[lengths > 0] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0], dtype=np.int64
    )
    return totals


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number the distinct values from zero, and give each value its number."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same in every process."""
    encoded = strings.dictionary_encode()
    distinct = as_bytes(encoded.dictionary)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]

"""Helpers for building small test corpora. All text, addresses and noise are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightaudit.session import setting

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id text_hash row node key leader position lines removed size copies copy target weight group draw score kept host "
    "token training term piece start home first check payload sha1 n_words n_lines class_id original _salt odd.name"
).split()
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate sentences from a mix of short and long random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.choice([2, 3, 5, 6, 7, 8])))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with random words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(string.ascii_lowercase, k=6))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, tiny, non-ASCII, repetitive and very long texts, including duplicates."""
    shared_text = generate_prose(1, 80)
    long_text = "\n".join(generate_prose(100 + i, 300) for i in range(90))
    return [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "x",
            "X",
            "one two",
            "\n\nsame\n\nsame\r\nsame\n",
            None,
            "",
            "12 345 $%&",
        ),
        "É İ K ß ǅ no break \U0001f600\U0001f600 \x00nul\x1c end 日本語のテキスト" * 3,
        *(
            "a" * 30_000,
            "ab " * 9000,
            "a" * 70,
            shared_text,
            shared_text,
            shared_text.upper(),
            f"{generate_prose(2, 40)}\n{shared_text}",
        ),
        *(long_text, f"{replace_random_words(long_text, 3, 20)}\n{shared_text}"),
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, an ID with two texts, and nulls in every column."""
    rows = to_document_rows(make_edge_case_texts())
    return [
        *rows,
        rows[14],
        (15, generate_prose(4, 60), "aa", "web", 1),
        (None, generate_prose(1, 80), None, None, None),
        (None,) * 5,
    ]


def to_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Convert texts to document rows with sequential IDs starting at zero."""
    sources = ["web", "books", None, "Zines"]
    return [
        (doc_id, text, "aa", sources[doc_id % 4], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return spark.createDataFrame(
        _to_arrow_table("documents", rows), DOCUMENTS_SCHEMA
    ).repartition(3, "doc_id")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each internal column name to test for name collisions."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def without_broadcasts(spark: SparkSession) -> AbstractContextManager:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read all rows of a table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for name, table in {
            **{name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS},
            **extra_tables,
        }.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def id_sort_key(doc_id: int | None) -> int:
    """Return a sort key that orders document IDs with nulls last."""
    return 2**63 - 1 if doc_id is None else doc_id


def find_connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(components, 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )

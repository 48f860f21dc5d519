"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    to_document_rows,
    make_edge_case_texts,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case documents with unique IDs and a partly overlapping benchmark of long, short and empty items."""
    items = [
        generate_prose(1, 30),
        "ONE, two!",
        None,
        "",
        "?!",
        "x",
        "ab " * 12,
        "É İ K",
        generate_prose(1, 30),
        generate_prose(99, 15),
        "é",
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        documents=to_document_rows(make_edge_case_texts()),
        benchmark=[*enumerate(items, 2)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty corpus tables and return their directory."""
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))

"""What each query returns, stated independently in DuckDB's SQL over the raw tables. The tests compare the two.

A file may select from another file's name as if that were a table.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """The names that have a SQL file."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """One statement that computes a name from the raw tables, with the files that it reads as common tables."""
    parts = ",\n".join(
        f"{part} AS (\n{text})" for part, text in _load_with_dependencies(name).items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    parts: dict[str, str] = {}
    for table in re.findall(r"(?:FROM|JOIN) (\w+)", text):
        if (SQL_DIR / f"{table}.sql").exists():
            parts |= _load_with_dependencies(table)
    return parts | {name: text}

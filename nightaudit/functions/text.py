"""String normalization for codes and identifiers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def trim_and_upper_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving non-ASCII letters unchanged."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def normalize_code(text: Column | str) -> Column:
    """Normalize a code to upper snake case: ``' Checked-In'`` becomes ``'CHECKED_IN'``. Blank strings become null."""
    return nullif(translate(trim_and_upper_ascii(text), " -", "__"), lit(""))

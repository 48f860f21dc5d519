"""Row-level security and column masking for users with restricted access to a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when


@dataclass(frozen=True)
class AccessPolicy:
    """SQL predicates that control which rows a user can see and when each protected column is unmasked.

    A predicate that evaluates to null denies access. All predicates are evaluated against the unmasked row.
    """

    row_filter: str = "true"
    shown_when: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the row filter and replace masked values with null."""
        unknown_cols = sorted(set(self.shown_when) - set(df.columns))
        if unknown_cols:
            raise ValueError(f"Cannot mask unknown columns: {', '.join(unknown_cols)}.")
        masks = {
            name: when(expr(condition), col(name))
            for name, condition in self.shown_when.items()
        }
        return df.where(self.row_filter).withColumns(masks)

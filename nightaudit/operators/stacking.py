"""Union DataFrames with the same schema into a single report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_col`` column."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )

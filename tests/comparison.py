"""Helpers for inspecting query plans and comparing query results with reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from nightaudit.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against views of the raw tables in ``data_dir``, replacing any tables given in ``overrides``."""
    with duckdb.connect() as connection:
        for name, table in overrides.items():
            connection.register(name, table)
        for name in SCHEMAS.keys() - overrides.keys():
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string. Thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point error caused by summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted

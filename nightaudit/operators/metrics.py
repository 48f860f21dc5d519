"""A metric layer: dimensions and measures are defined once and can be queried at any grain."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, grouping, lit, when

from nightaudit.operators.dedup import first_per_key


@dataclass(frozen=True)
class MetricDefinition:
    """Named SQL expressions over one source table: row-level dimensions and aggregate measures."""

    name: str
    source: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    description: str = ""

    @classmethod
    def from_file(cls, path: str | Path) -> MetricDefinition:
        """Read a TOML, JSON or YAML file. Expressions are a mapping by name, or a list of ``name``/``expr`` entries."""
        path = Path(path)
        document = _load_document(path)
        return cls(
            name=document.get("name", path.stem),
            source=document["source"],
            dimensions=_expressions_by_name(document["dimensions"]),
            measures=_expressions_by_name(document["measures"]),
            description=document.get("description", ""),
        )

    def over(self, source: DataFrame) -> MetricView:
        """Bind the definition to its source DataFrame."""
        return MetricView(self, _with_dimensions(source, self.dimensions))


@dataclass(frozen=True)
class MetricView:
    """A definition bound to a DataFrame. Measures are always computed from source rows, never re-aggregated."""

    definition: MetricDefinition
    rows: DataFrame

    def where(self, condition: Column | str) -> MetricView:
        """Filter the view by a condition on its dimensions."""
        condition = expr(condition) if isinstance(condition, str) else condition
        dimensions = list(self.definition.dimensions)
        try:
            self.rows.select(*dimensions).select(condition)
        except AnalysisException as error:
            raise ValueError(
                f"A filter must be a condition on the dimensions {', '.join(dimensions)}."
            ) from error
        return replace(self, rows=self.rows.where(condition))

    def with_dimensions(self, **expressions: str) -> MetricView:
        """Return a view with additional ad hoc dimensions, such as the month of a date."""
        definition = replace(
            self.definition, dimensions={**self.definition.dimensions, **expressions}
        )
        return MetricView(definition, _with_dimensions(self.rows, expressions))

    def with_measures(self, **expressions: str) -> MetricView:
        """Return a view with additional ad hoc measures."""
        return replace(
            self,
            definition=replace(
                self.definition, measures={**self.definition.measures, **expressions}
            ),
        )

    def measure(self, *names: str, by: Sequence[str] = ()) -> DataFrame:
        """Compute the named measures (default: all) grouped by the dimensions, or one total row if ``by`` is empty."""
        _reject_unknown("dimensions", by, self.definition.dimensions)
        return self.rows.groupBy(*by).agg(*self._aggregates(names))

    def cube(self, *names: str, by: Sequence[str]) -> DataFrame:
        """Compute the measures for every subset of the dimensions in one pass.

        ``grain`` lists the grouping set, which distinguishes a subtotal from a group whose value is null. The grand
        total, ``all``, is returned even for empty input.
        """
        _reject_unknown("dimensions", by, self.definition.dimensions)
        aggregates = self._aggregates(names)
        grouping_set = concat_ws(",", *(when(grouping(name) == 0, name) for name in by))
        grain = when(grouping_set == "", "all").otherwise(grouping_set).alias("grain")
        cube_df = self.rows.cube(*by).agg(
            grain, *aggregates, lit(False).alias("_stand_in")
        )
        fallback_total = self.rows.limit(0).agg(
            lit("all").alias("grain"), *aggregates, lit(True).alias("_stand_in")
        )
        cells = first_per_key(
            cube_df.unionByName(fallback_total, allowMissingColumns=True),
            ["grain", *by],
            ["_stand_in"],
        )
        return cells.select("grain", *by, *(names or self.definition.measures))

    def _aggregates(self, names: Sequence[str]) -> list[Column]:
        measures = self.definition.measures
        _reject_unknown("measures", names, measures)
        return [expr(f"{measures[name]} AS `{name}`") for name in names or measures]


def _with_dimensions(df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    computed = {
        name: expr(expression)
        for name, expression in dimensions.items()
        if expression != name
    }
    return df.withColumns(computed) if computed else df


def _reject_unknown(kind: str, names: Sequence[str], known: Mapping[str, str]) -> None:
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown)}. The view has {', '.join(known)}."
        )


def _expressions_by_name(
    expressions: Mapping[str, str] | Sequence[Mapping[str, str]],
) -> dict[str, str]:
    if isinstance(expressions, Mapping):
        return dict(expressions)
    return {entry["name"]: entry["expr"] for entry in expressions}


def _load_document(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"Reading {path.name} needs PyYAML; TOML and JSON definitions need nothing."
        ) from error
    return yaml.safe_load(text)

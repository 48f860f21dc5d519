"""Typing the fields of JSON objects, and finding out which fields there are."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from nightaudit.functions.dates import parse_date
from nightaudit.functions.json_text import (
    extract_field_texts,
    is_json_object,
    infer_json_type,
    outline,
    variant_placeholder,
    parse_fields_with_sentinel,
    parse_variants_with_sentinel,
    extract_parsed_fields,
    extract_parsed_variants,
    without_leading_fields,
)

# For each kind of field: the type it is parsed to, and how to get that from a value's text and its outline.
FIELD_TYPES = {
    "bigint": ("bigint", "try_cast({outline} AS bigint)"),
    "double": ("double", "try_cast({outline} AS double)"),
    "boolean": (
        "boolean",
        "if({outline} IN ('true', 'false'), {outline} = 'true', NULL)",
    ),
    "string": ("string", "if({outline} = '', {text}, NULL)"),
    "array": (
        "array<string>",
        "if({outline} LIKE '[%', from_json({text}, 'array<string>'), NULL)",
    ),
    "struct": (
        "map<string,string>",
        "if({outline} LIKE '{{%', from_json({text}, 'map<string,string>'), NULL)",
    ),
    "date": ("string", "{text}"),
    "text": ("string", "{text}"),
}
# What the parser puts into a string field when the value is no string, though a string may also look like it.
OTHER_VALUE = r'\A(?:[\[{"]|(?:true|false|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\z)'


@dataclass(frozen=True)
class Field:
    """A top-level field of an object and the column that holds it.

    ``kind`` is a kind of JSON value, or ``date`` for a string that spells a date, or ``text`` for any value at all.
    Nothing is coerced, except that any number is a double.
    """

    name: str
    kind: str
    stored_as: str | None = None

    @property
    def column(self) -> str:
        """The column's name, which is the field's unless that cannot be a column."""
        return self.stored_as or self.name


def with_typed_fields(rows: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Add the struct ``fields``, in which a field that is missing or does not fit its kind is null.

    ``is_corrupt`` tells that the text is not one JSON object, and ``has_misfit`` that some value did not fit. Texts
    are parsed once, straight to their types. Only where that fails or leaves doubt is each value examined.
    """
    names = [field.name for field in fields]
    doubts = [
        col(f"_typed.field_{at}").rlike(OTHER_VALUE)
        for at, it in enumerate(fields)
        if it.kind == "string"
    ]
    parsed = (
        rows.withColumn(
            "_typed",
            parse_fields_with_sentinel(
                text, {field.name: FIELD_TYPES[field.kind][0] for field in fields}
            ),
        )
        .withColumn("_typed", extract_parsed_fields("_typed", text))
        .withColumn(
            "_typed",
            when(reduce(or_, doubts, lit(False)), None).otherwise(col("_typed")),
        )
        .withColumn(
            "_texts",
            when(
                isnull("_typed"),
                parse_fields_with_sentinel(text, dict.fromkeys(names, "string")),
            ),
        )
        .withColumn("_texts", extract_parsed_fields("_texts", text))
        .withColumn(
            "_outlines",
            when(isnotnull("_texts"), extract_field_texts(outline(text), names)),
        )
        .withColumn(
            "fields",
            struct(
                *(
                    _extract_field_value(field, at).alias(field.column)
                    for at, field in enumerate(fields)
                )
            ),
        )
    )
    misfits = ", ".join(
        f"fields.`{field.column}` IS NULL AND (_typed.field_{at} IS NOT NULL OR _texts.field_{at} IS NOT NULL)"
        for at, field in enumerate(fields)
    )
    flags = f"_typed IS NULL AND _texts IS NULL AS is_corrupt, array_contains(array({misfits}), true) AS has_misfit"
    result = parsed.selectExpr(*rows.columns, f"struct({flags}, fields) AS _result")
    # A generator of one row, unlike a projection, is not copied into later filters, which would parse again.
    return result.selectExpr(*rows.columns, "inline(array(_result))")


def infer_fields(rows: DataFrame, text: str) -> DataFrame:
    """One row per top-level field of the JSON objects in a text column, as ``field_types`` describes it."""
    return resolve_field_types(count_json_types(rows, text))


def count_json_types(
    rows: DataFrame, text: str, known: Sequence[str] = ()
) -> DataFrame:
    """How often each top-level field, other than the ``known`` ones, has each ``kind`` of value. Counts add up.

    Texts are parsed once, to variants. Only where that fails is a text checked, outlined and parsed again.
    """
    if known:
        # Known fields need no parser. The generator keeps the filter below from cutting them off a second time.
        rows = rows.select(
            explode(array(without_leading_fields(text, known))).alias(text)
        )
        # Listing the names is much cheaper than examining the values, and most objects have nothing new.
        names = when(col(text) != "{}", json_object_keys(text))
        rows = rows.where(size(array_except(names, lit(list(known)))) > 0)
    parsed = rows.select(text, parse_variants_with_sentinel(text).alias("_parsed"))
    unknown = F.filter(
        map_entries(extract_parsed_variants("_parsed", text)),
        lambda entry: ~entry.key.isin(*known),
    )
    outlines = transform(
        unknown,
        lambda entry: entry.withField("value", variant_placeholder(entry.value)),
    )
    examined = when(
        is_json_object(text),
        map_entries(from_json(outline(text), "map<string,string>")),
    )
    objects = parsed.select(coalesce(outlines, examined).alias("entries"))
    values = _deduplicate_entries(objects).where(~col("key").isin(*known))
    return values.groupBy(
        col("key").alias("field_name"), infer_json_type("value").alias("kind")
    ).count()


def resolve_field_types(kinds: DataFrame) -> DataFrame:
    """Sum up counted kinds by field.

    ``present`` counts the objects that have the field and ``filled`` those where it is not null. ``data_type`` is the
    kind that all its values share; whole and fractional numbers make a double, and any other mixture a string.
    """
    data_type = """
        CASE WHEN min(kind) = max(kind) THEN max(kind)
             WHEN every(kind IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END
    """
    return kinds.groupBy("field_name").agg(
        expr(f"{data_type} AS data_type"),
        expr("sum(count) AS present"),
        expr("sum(if(kind IS NULL, 0, count)) AS filled"),
    )


def _extract_field_value(field: Field, at: int) -> Column:
    examined = FIELD_TYPES[field.kind][1].format(
        text=f"_texts.field_{at}", outline=f"_outlines.field_{at}"
    )
    value = expr(f"coalesce(_typed.field_{at}, {examined})")
    return parse_date(value) if field.kind == "date" else value


def _deduplicate_entries(objects: DataFrame) -> DataFrame:
    """The ``key`` and ``value`` of the parsed objects' ``entries``, which include all those of a repeated name."""
    listed = objects.selectExpr("entries", "entries.key AS names")
    last_ones = "filter(entries, (entry, at) -> NOT array_contains(slice(names, at + 2, size(names)), entry.key))"
    return listed.selectExpr(
        f"inline(if(size(array_distinct(names)) < size(names), {last_ones}, entries))"
    )

"""Tests for counting the JSON types of payload fields. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from nightaudit.functions.json_text import without_leading_fields
from nightaudit.operators import json_fields
from tests.samples import make_df, collect_tuples


def collect_kind_counts(spark, *bodies):
    return collect_tuples(
        json_fields.count_json_types(
            make_df(spark, "body string", *zip(bodies)), "body", ["known"]
        )
    )


def test_typical_objects_do_not_need_outline_fallback(spark, monkeypatch):
    monkeypatch.setattr(json_fields, "outline", lambda column: lit("{}"))
    values = [
        "1",
        "-0",
        "1.0",
        "1e2",
        "9223372036854775808",
        '"1"',
        "true",
        "[]",
        "{}",
        "null",
        '"early", "a": 2',
    ]
    assert collect_kind_counts(
        spark, *(f'{{"known": 1, "a": {value}}}' for value in values)
    ) == [
        ("a", None, 1),
        ("a", "array", 1),
        ("a", "bigint", 3),
        ("a", "boolean", 1),
        ("a", "double", 3),
        ("a", "string", 1),
        ("a", "struct", 1),
    ]


def test_counts_values_unsupported_by_variant_and_skips_malformed_json(spark):
    malformed_bodies = [
        '{"c": 1} trailing',
        '{"c": 1}, {"c": 2}',
        '{"c": NaN}',
        '{"c": 1',
    ]
    assert collect_kind_counts(
        spark, '{"a": {"k": 1, "k": 2}, "b": 1}', *malformed_bodies
    ) == [("a", "struct", 1), ("b", "bigint", 1)]


def test_strips_leading_known_fields_before_parsing(spark):
    expected = {
        '{"a": "x, y", "b": -1.5, "new": 2, "a": 1}': '{"new": 2, "a": 1}',
        '{ "b" : null,\n"a":true }': "{}",
        '{"a": 1, "b": {"a": 1}}': '{"b": {"a": 1}}',
        '{"a": 1, "b": 2,}': '{"b": 2,}',
        '{"cxd": 1}': '{"cxd": 1}',
    }
    bodies_df = make_df(spark, "body string", *zip(expected))
    assert (
        dict(
            collect_tuples(
                bodies_df.select(
                    "body", without_leading_fields("body", ["a", "b", "c.d"])
                )
            )
        )
        == expected
    )


def test_stripping_known_fields_does_not_mask_corruption_or_new_fields(
    spark, monkeypatch
):
    template = '{"known": "x", "known": -10.25, "known": null, "new_%d": 1, "known": 0}'
    corruption_tokens = ["", *'{}[],:"\\ \n\x0b\x00' + "0-.eé"]
    edit_ranges = [
        (offset, offset + width)
        for offset in range(template.index("%"))
        for width in (0, 1)
    ]
    mutated_templates = [
        template[:start] + token + template[end:]
        for start, end in edit_ranges
        for token in corruption_tokens
    ]
    bodies = [body % index for index, body in enumerate(mutated_templates)]
    type_counts = collect_kind_counts(spark, *bodies)
    monkeypatch.setattr(
        json_fields, "without_leading_fields", lambda column, field_names: col(column)
    )
    assert type_counts == collect_kind_counts(spark, *bodies) != []

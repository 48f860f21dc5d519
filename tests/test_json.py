"""Tests for strict JSON typing, using Python's parser as the reference. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import date

import pytest

from nightaudit.functions.json_text import is_json_object
from nightaudit.operators.json_fields import infer_fields
from nightaudit.plans.bronze import (
    PAYLOAD_COLUMNS,
    PAYLOAD_FIELDS,
    parse_landed_files,
    find_parse_errors,
)
from tests.samples import make_df, make_landed_file, payload, collect_tuples

VALUES = [
    *(
        "1",
        "-0",
        "1.0",
        "1e2",
        "2.5",
        "9223372036854775807",
        "9223372036854775808",
        "true",
        "null",
        "[1]",
        "{}",
    ),
    *(
        '"1"',
        '""',
        '"NaN"',
        '"true"',
        '"[1]"',
        '" H-1 "',
        '"2024-02-29"',
        '"2023-02-29"',
        '{"a":{"b":1,"b":2}}',
    ),
    *('"a\\": 1"', '"\\\\"', '["x", {"y": ":"}]'),
]
CORRUPTION_TOKENS = [
    *"{}[],:\"\\ \n\t'0-.e",
    "null",
    "NaN",
    "{}",
    ",{}",
    "]}",
    '"k":',
    "\x00",
    "﻿",
    "é",
]


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_with_python(value, data_type):
    if data_type == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    if data_type == "string" or not isinstance(value, str):
        return value if isinstance(value, str) else None
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    field_names = [*PAYLOAD_COLUMNS[:6], "Hotel_ID", "hotel\\u005fid"]
    samples = set()
    while len(samples) < 6_000:
        pairs = (
            f'"{rng.choice(field_names)}": {rng.choice(VALUES)}'
            for _ in range(rng.randrange(5))
        )
        text = "{" + ", ".join(pairs) + "}"
        for _ in range(rng.choice([0, 0, 1, 2])):
            offset = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:offset]
                + rng.choice(["", rng.choice(CORRUPTION_TOKENS)])
                + text[offset + rng.randrange(3) :]
            )
        samples.add(text)
    return sorted(samples | set(VALUES) | {""})


def test_is_json_object_matches_python_parser(spark, texts):
    validated_df = make_df(
        spark, "text string", *((text,) for text in texts)
    ).withColumn("valid", is_json_object("text"))
    assert dict(collect_tuples(validated_df)) == {
        text: parse_with_python(text) is not None for text in texts
    }


def test_bronze_casts_and_rescued_data_match_python_reference(spark, texts):
    bronze_df = parse_landed_files(
        make_df(
            spark, "landed_files", *(make_landed_file(text, text) for text in texts)
        )
    )
    for row in bronze_df.toArrow().to_pylist():
        text = row["_file_path"]
        document = parse_with_python(text)
        values = document or {}
        expected = {
            field.name: cast_with_python(values.get(field.name), field.kind)
            for field in PAYLOAD_FIELDS
        }
        is_lossy = document is None or any(
            expected[name] is None and values.get(name) is not None for name in expected
        )
        assert {name: row[name] for name in PAYLOAD_COLUMNS} == expected, text
        assert (row["is_corrupt"], row["_rescued_body"]) == (
            document is None,
            text if is_lossy else None,
        ), text


def test_parse_errors_include_raw_values(spark):
    files_df = make_df(
        spark,
        "landed_files",
        make_landed_file("empty", ""),
        make_landed_file("fine", payload(occupancy_rate=7, walkins=None, further="x")),
        make_landed_file(
            "misfits",
            payload(
                7,
                "2024-02-30",
                walkins=11.0,
                adr_eur="9,5",
                nps_score={"z": [1, 2], "a": "é"},
            ),
        ),
        make_landed_file("numeric date", payload(day=20240305)),
    )
    assert collect_tuples(find_parse_errors(parse_landed_files(files_df))) == [
        ("empty", "*", "corrupt", ""),
        ("misfits", "adr_eur", "wrong_type", "9,5"),
        ("misfits", "hotel_id", "wrong_type", "7"),
        ("misfits", "metric_date", "bad_date", "2024-02-30"),
        ("misfits", "nps_score", "wrong_type", '{"z":[1,2],"a":"é"}'),
        ("misfits", "walkins", "wrong_type", "11.0"),
        ("numeric date", "metric_date", "wrong_type", "20240305"),
    ]


def test_single_mismatched_value_widens_inferred_type(spark):
    bodies = [
        '{"whole": 1, "huge": 1, "mixed": 1, "never": null, "twice": "x", "twice": true, "list": [], "Whole": {}}',
        '{"whole": -5, "huge": 9223372036854775808, "mixed": "1", "list": [1, "a"]}',
        '{"whole": "ignored, as the body is cut off"',
    ]
    assert collect_tuples(
        infer_fields(
            make_df(spark, "body string", *((body,) for body in bodies)), "body"
        )
    ) == [
        ("Whole", "struct", 1, 1),
        ("huge", "double", 2, 2),
        ("list", "array", 2, 2),
        ("mixed", "string", 2, 2),
        ("never", "string", 1, 0),
        ("twice", "boolean", 1, 1),
        ("whole", "bigint", 2, 2),
    ]


def test_parses_long_escaped_strings_without_truncation(spark):
    long_string = '"\\: ' * 50_000
    bronze_df = parse_landed_files(
        make_df(
            spark,
            "landed_files",
            make_landed_file("a", payload(source_endpoint=long_string, walkins="1")),
        )
    )
    assert collect_tuples(bronze_df, "source_endpoint", "walkins", "nps_score") == [
        (long_string, None, 60.5)
    ]


def test_rescued_numbers_preserve_original_formatting(spark):
    numbers = [
        "12345678.5",
        "1e2",
        "1e400",
        "0.12345678901234567890123",
        "-0.0",
        "1E+2",
    ]
    expected = {number: number for number in numbers} | {'"7"': "7"}
    expected['[1e2, {"a 1": -2.50}, "3\\" 4"]'] = '[1e2,{"a 1":-2.50},"3\\" 4"]'
    files_df = make_df(
        spark,
        "landed_files",
        *(
            make_landed_file(value, f'{{"note-1": 5,\n"walkins": {value}}}')
            for value in expected
        ),
    )
    assert (
        dict(
            collect_tuples(
                find_parse_errors(parse_landed_files(files_df)),
                "file_path",
                "raw_value",
            )
        )
        == expected
    )

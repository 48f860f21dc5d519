"""Tests for column expressions and reporting periods."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from nightaudit.functions import kpis
from nightaudit.functions.dates import (
    Period,
    date_parts,
    parse_date,
    utc_date,
    utc_hour,
)
from nightaudit.functions.numbers import percent, ratio, zero_fill
from nightaudit.functions.text import normalize_code
from tests.samples import at, make_df, collect_tuples


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", *((value,) for value in values))
    return dict(collect_tuples(df.select("x", expression.alias("y"))))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-3-5",
        "2024-03",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05T00",
        "0000-01-01",
        None,
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid_dates)
    assert (
        evaluate_expression(spark, "string", expected, parse_date(col("x"))) == expected
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        at("2024-03-01 00:00:00"),
        at("2024-02-29 23:59:59.999999"),
        at("1969-12-31 23:59:59.5"),
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, utc_date("x")) == {
        ts: ts.date() for ts in timestamps
    }
    assert evaluate_expression(spark, "timestamp", timestamps, utc_hour("x")) == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def test_date_parts_are_zero_padded(spark):
    parts_df = make_df(spark, "x date", (date(987, 3, 5),)).withColumns(date_parts("x"))
    assert collect_tuples(parts_df, "year", "month", "day") == [("0987", "03", "05")]


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        (Period.days_before(date(2024, 6, 7), 60), "2024-04-08", "2024-06-06"),
        (Period.week_to_date(date(2024, 6, 3)), "2024-06-03", "2024-06-03"),
        (Period.week_to_date(date(2025, 1, 5)), "2024-12-30", "2025-01-05"),
        (Period.month_before(date(2024, 3, 31)), "2024-02-01", "2024-02-29"),
        (Period.quarter_before(date(2024, 1, 1)), "2023-10-01", "2023-12-31"),
        (Period.quarter_before(date(2024, 6, 30)), "2024-01-01", "2024-03-31"),
    ],
)
def test_period_boundaries(period, first, last):
    assert (str(period.first), str(period.last)) == (first, last)


def test_empty_period_raises_value_error():
    with pytest.raises(ValueError, match="at least one day"):
        Period.days_before(date(2024, 6, 7), 0)


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(spark, "double", [0.0, 4.0], ratio(lit(1), "x")) == {
        0.0: None,
        4.0: 0.25,
    }
    assert evaluate_expression(
        spark, "bigint", [0, 4], zero_fill(percent(lit(1), "x"))
    ) == {0: 0.0, 4: 25.0}


def test_revpar_rounds_half_away_from_zero(spark):
    expected = {100: 1.01, -100: -1.01, 0: None, None: None}
    assert (
        evaluate_expression(
            spark, "bigint", expected, kpis.revpar(lit(100.5), col("x"))
        )
        == expected
    )


def test_gop_proxy_requires_exact_segment_match(spark):
    expected = {
        "Beachfront Luxury": 62.0,
        "All-Inclusive": 58.0,
        "Family Resort": 52.0,
        "Urban": 46.0,
    }
    expected |= {"Wellness": 55.0, "urban": 50.0, None: 50.0}
    assert (
        evaluate_expression(
            spark, "string", expected, kpis.gop_proxy(lit(100.0), col("x"))
        )
        == expected
    )


def test_normalize_code_uppercases_only_ascii(spark):
    expected = {
        " Checked-In": "CHECKED_IN",
        "checked  out ": "CHECKED__OUT",
        "\tnó": "\tNó",
        "  ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, normalize_code("x")) == expected
    )
